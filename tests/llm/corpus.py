"""Small document tables for the tests; all texts are made up."""

WORDS = "the red fox ran over a low hill and then slept near old stones by water".split()

SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, "
          "size string, shard string, key string, fingerprint string, rank string")


def prose(start: int, words: int) -> str:
    """Words in an order that differs for every start."""
    return " ".join(WORDS[(start * 7 + i * i + i * start) % len(WORDS)] + str((start * i) % 9) for i in range(words))


ODD_TEXTS = [None, "", "  \n\t ", "a", "é ß 漢字 \U0001f600", "\n\n\n", "a a a a a a", "x" * 5000, prose(1, 4000),
             prose(2, 60), prose(2, 60), "no\x00ne\x0b\x1cend", "|*#$", "One line.\nOne line.\nOne line."]


def documents(spark, texts, sources=("b", "a", None)):
    """Rows with columns whose names the operators use themselves."""
    rows = [(i, t, sources[i % len(sources)], None, None, "x", "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Odd texts, a row without an id and a row that repeats another."""
    odd = documents(spark, ODD_TEXTS)
    return odd.unionByName(odd.where("doc_id = 9")).unionByName(odd.where("doc_id = 8").selectExpr(
        "cast(null as long) AS doc_id", *[c for c in odd.columns if c != "doc_id"]))
