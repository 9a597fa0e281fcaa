"""Small tables with odd rows. All texts, ids and personal data here are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
WORDS = "the river bends past seven old mills before it meets a wide and quiet sea where boats wait for morning tides".split()


def prose(seed: int, size: int = 80) -> str:
    """Different text for each seed, without any repeated window of three words."""
    return " ".join(f"{WORDS[(i * (seed % 7 + 1) + seed) % len(WORDS)]}{(i * 31 + seed) % 97}" for i in range(size))


TEXTS = [
    (1, prose(1)), (2, prose(2) + "\nA shared line of text.\n" + prose(3)), (3, "\t a SHARED line of text. \nshort\n" + prose(4)),
    (4, prose(1)), (5, None), (6, ""), (7, "\n\n \n"), (8, "A shared line of text.\nA shared line of text."), (8, "A shared line of text.\nA shared line of text."),
    (9, "É" * 12 + "\n" + "é" * 12), (10, "é" * 12 + "\nword"), (None, "A shared line of text.\nno id here"), (None, None),
    (11, " ".join(["again and again"] * 40)), (12, prose(12, 5000)), (13, prose(1).replace("river", "stream", 1)), (2, "another text of document two"),
]


def documents(spark, texts=TEXTS, **extra):
    """The table ``documents`` of these texts, with ``extra`` constant columns."""
    from pyspark.sql import functions as F

    rows = [(i, t, "en", "s0", len(t or "")) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).withColumns({name: F.lit(value) for name, value in extra.items()})
