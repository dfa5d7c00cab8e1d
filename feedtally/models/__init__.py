"""Models trained on the archive: language, topic domain, popularity, hotspots and topics."""
