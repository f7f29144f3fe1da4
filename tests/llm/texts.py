"""Made-up documents with every oddity an operator must bear."""

SCHEMA = "doc_id long, text string, source string, n_words string, row int"
LONG = "lorem ipsum dolor sit amet " * 30_000
ODD = [
    (1, None, "a", "own", 1),
    (2, "", "a", "own", 2),
    (3, " \t\n ", None, None, 3),
    (4, "One two, three! Größe ñandú.", "b", "own", 4),
    (4, "One two, three! Größe ñandú.", "b", "own", 4),
    (None, "one two, three! größe ñandú.", "b", "own", 5),
    (5, LONG, None, "own", 6),
    (6, "one two, three! Größe ñandú.", None, "own", 7),
]


def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def none(spark):
    return spark.createDataFrame([], SCHEMA)
