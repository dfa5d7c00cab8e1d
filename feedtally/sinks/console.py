"""Console sink for monitoring a running stream."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from feedtally.operators.categories import client_preview
from feedtally.sinks.periods import Periods


def print_client_counts(tables: Mapping[str, DataFrame], batches: Periods) -> None:
    """Print up to ten client counts for each batch that was just written. An updated batch is printed again.

    Rows are fetched one partition at a time, since a replay may write any number of batches at once.
    """
    if batches:
        for row in (
            client_preview(tables["tweet_sources"])
            .sort("batch_start", "category", "rule_id")
            .toLocalIterator()
        ):
            print(
                f"batch {row.batch_start}  {row.category:8} rule {row.rule_id:20} {row['count']:>9}"
            )
