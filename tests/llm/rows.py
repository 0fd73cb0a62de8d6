"""Small made-up rows that the tests of the text operators share."""

from pyspark.sql import DataFrame, SparkSession

PROSE = " ".join(f"word{i} of{i % 7} text{i * 31 % 97}" for i in range(60))

#: Made-up texts: NULL, empty, white space, short, very long, copies, a near copy, one word without end.
TEXTS = [None, "", " \n\t ", "one", "Two words.", PROSE, PROSE, PROSE.upper(), PROSE + " and more", "x" * 9000,
         "é ß 日本 \U0001F600 " * 40, "same line here\n" * 30, (PROSE + "\n") * 40]


def made_documents(spark: SparkSession, texts: list[str | None] = TEXTS) -> DataFrame:
    """Numbered texts, with one row repeated, one without an id, and columns named like results."""
    rows = [(i, text, "kept?", 5) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", None, None)], "doc_id bigint, text string, kept string, n_words int")


def texts_of(documents: DataFrame) -> list[tuple[int | None, str]]:
    return [(row["doc_id"], row["text"] or "") for row in documents.select("doc_id", "text").collect()]


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)
