"""Small document tables with awkward rows.  All texts here are made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, document string"


def documents(spark, texts, sources=None, langs=None):
    """Documents with ids 0, 1, ... (an id may be given in a pair), and columns whose names could clash."""
    rows = []
    for i, text in enumerate(texts):
        doc_id, text = text if isinstance(text, tuple) else (i, text)
        source = sources[i] if sources else f"s{i % 3}"
        rows.append((doc_id, text, langs[i] if langs else "en", source, None, "x", None, "y"))
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


ODD_TEXTS = [None, "", " \t\n", "a", "é" * 3, "word " * 30_000, "\u2028x\u00a0y", "🙂 mixed 🙂", "a", "same text", "same text", "same  text\n"]
