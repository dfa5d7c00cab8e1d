"""End-to-end test of the corpus pipeline, on a corpus with one test case per stage."""

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from feedtally.llm.queries import PACKING_TOKENIZER
from tests.compare import collect_rows
from tests.llm.corpus import replace_words, generate_text


def test_each_stage_consumes_previous_stage_output(
    spark, tmp_path, tokenizer_dir, monkeypatch
):
    footer = generate_text(50, 70)
    benchmark_text = generate_text(51, 20)
    clean_texts = {n: generate_text(n, 80) for n in range(12)}
    texts = {n: f"{text}\n{footer}" for n, text in clean_texts.items()} | {
        1: f"Home | About | Contact\n{clean_texts[1]}",
        2: f"{benchmark_text[:-1]}, {clean_texts[2]}",
        20: " | ".join(generate_text(20, 80).split()),
        21: None,
        22: replace_words(clean_texts[0], 40),
        23: clean_texts[1],
    }
    columns = {
        "doc_id": list(texts),
        "text": list(texts.values()),
        "n_chars": [0] * len(texts),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs_df, data_dir):
            stage_inputs[name] = collect_rows(docs_df)
            return stage(spark, docs_df, data_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))

    expected_texts = clean_texts | {2: f", {clean_texts[2]}"}
    assert [row[0] for row in stage_inputs["line_dedup"]] == [*clean_texts, 22, 23]
    assert not any(footer in text for _, text, _ in stage_inputs["near_dedup"])
    assert [row[0] for row in stage_inputs["decontamination"]] == list(clean_texts)
    assert stage_inputs["packing"] == [
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    ]
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{PACKING_TOKENIZER}")
    assert collect_rows(packed_df, "doc_id", "length") == [
        (n, len(tokenizer.encode(text)) + 1) for n, text in expected_texts.items()
    ]
