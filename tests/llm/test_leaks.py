import random

from larder.llm.leaks import find_leaks, unsearched_items

# Made-up questions in the manner of a benchmark.
ITEMS = [
    (1, "A farmer called Tom Miller sells 12 kg of apples to Anna, and then Anna gives 12 kg of pears back to Tom Miller. How many are left?"),
    (2, "Which of these rivers flows through the most countries before it reaches the sea at last?"),
    (3, "Too short"), (4, None), (None, "which of these rivers flows"),
]
COPY = ITEMS[1][1]


def test_copies_and_other_values(spark):
    rng = random.Random(2)
    filler = " ".join(rng.choice("red green blue old new big small".split()) for _ in range(400))
    other = ITEMS[0][1].replace("Tom Miller", "Jim").replace("12", "3,500.5").replace("Anna", "Maria Lopez").replace("kg", "pounds")
    mixed = other.replace("3,500.5", "7", 1).replace("to Maria Lopez", "to Jim", 1)
    documents = [
        (1, filler + " " + COPY + " " + filler), (2, COPY.upper()), (3, filler), (4, other), (5, mixed),
        (6, COPY.replace("rivers", "streams")), (7, COPY[:30]), (8, None), (9, ""), (10, COPY), (10, COPY), (None, COPY),
        (11, filler + ". " + COPY.replace("through", "right through")), (12, (filler + ". ") * 50 + COPY), (13, ITEMS[0][1]),
    ]
    found = find_leaks(spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, item_id int"),
                       spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, doc_id string"))
    got = {(r.doc_id, r.item_id): r.reworded for r in found.collect()}
    assert got == {(i, 2): False for i in (1, 2, 6, 10, 11, 12)} | {(4, 1): True, (13, 1): False}


def test_repeated_phrases_stray_windows_and_equal_values(spark):
    # A made-up question that repeats a phrase.
    train = "A train travels 60 km in 2 hours and then travels 90 km in 3 hours. How far is that?"
    other = "A train travels 80 km in 4 hours and then travels 50 km in 5 hours. How far is that?"
    documents = [
        (1, other), (2, other + " It travels 7 km in 9 hours."), (3, other + " " + other.replace("80", "81").replace("50", "51")),
        (4, other.replace("50", "80").replace("5 hours", "4 hours")), (5, "It travels 1 km in 9 hours. " + other.replace("then", "after that")),
        (6, "The bus travels 80 km in 4 hours."), (7, train),
    ]
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"),
                       spark.createDataFrame([(1, train), (1, ITEMS[0][1] * 3)], "item_id long, text string")).collect()
    assert {r.doc_id: r.reworded for r in found} == {1: True, 2: True, 3: True, 4: True, 5: True, 7: False}


def test_short_items_are_found_as_whole_lines_or_sentences(spark):
    documents = [(1, "First solve 12 + 30. Then rest. The end"), (2, "Solve 12 + 31."), (3, "solve"), (4, "Solve 12 + 30."),
                 (5, "The first line\nsolve 12 + 30\nthe"), (6, "Then rest a while. Now, then rest."), (7, "The"), (8, "So: solve 12 + 30!")]
    items = spark.createDataFrame([(1, "Solve 12 + 30."), (2, "Then rest"), (3, COPY), (4, "The"), (5, ""), (6, None), (7, "solve")],
                                  "item_id long, text string")
    found = find_leaks(spark.createDataFrame(documents, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id, r.share, r.reworded) for r in found.collect()} == {
        (1, 2, 1, False), (4, 1, 1, False), (5, 1, 1, False), (8, 1, 1, False)}
    assert {r.item_id for r in unsearched_items(items).collect()} == {4, 5, 6, 7}


def test_empty_tables(spark):
    texts = spark.createDataFrame([(1, COPY)], "doc_id long, text string")
    items = texts.withColumnRenamed("doc_id", "item_id")
    assert find_leaks(texts.where("false"), items).count() == 0
    assert find_leaks(texts, items.where("false")).count() == 0
    assert find_leaks(texts, items).count() == 1
