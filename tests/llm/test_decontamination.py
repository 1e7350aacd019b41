"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

from stallbook.llm.decontamination import detect_contamination, drop_contaminated
from tests.llm.corpus import (
    create_documents_df,
    collect_documents,
    edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows

ITEM_TEMPLATE = "{} walks {} to the old mill and then {} rests for {} before {} walks back home again"
BENCHMARK_ITEM = ITEM_TEMPLATE.format("Tom", "3 miles", "Tom", "20 minutes", "Tom")
SHORT_ITEM = "which river is longer than the other one"
CAPITALIZED_ITEM = "Red Fox, Old Owl, Tall Elk, Wise Bat, Slow Cod"
BENCHMARK = [
    (1, BENCHMARK_ITEM),
    (1, BENCHMARK_ITEM),
    (2, SHORT_ITEM),
    (3, CAPITALIZED_ITEM),
    (4, "yes or no"),
    (5, None),
    (6, ""),
    (7, "große straße " + random_text(7, 9)),
    (8, "他每天早上走三公里去学校上课"),
    (None, random_text(9, 15)),
]

# Each case is (text, matched benchmark item ids, number of changed template slots).
CONTAMINATED_CASES = [
    (f"{random_text(11, 40)}. {BENCHMARK_ITEM}. {random_text(12, 9)}", [1], 0),
    (
        ITEM_TEMPLATE.format(
            "Mary Jane", "1,200.5 km", "Mary Jane", "two hours", "Mary Jane"
        ),
        [1],
        5,
    ),
    (BENCHMARK_ITEM.upper().replace(" ", "!! "), [1], 0),
    (ITEM_TEMPLATE.format("tom", "7 yards", "tom", "9 days", "tom"), [1], 4),
    (f"{random_text(13, 50_000)} {SHORT_ITEM}? {BENCHMARK_ITEM}", [1, 2], 0),
    (CAPITALIZED_ITEM, [3], 0),
    (BENCHMARK[7][1].upper(), [7], 0),
    ("问题：他每天早上走三公里去学校上课。", [8], 0),
    (random_text(9, 15), [], 0),
]
CLEAN_TEXTS = [
    ITEM_TEMPLATE.format("Ann", "5 miles", "Bob", "5 miles", "Cyd"),
    "Big Cat, New Hen, Thin Eel, Fast Ant, Lazy Pig",
    "yes or no",
    " ".join(random_text(9, 15).split()[:9]),
    "which river is longer",
    "than the other one",
]
CLEAN_ROWS = [*enumerate(CLEAN_TEXTS, 100), *edge_case_documents()]


def create_benchmark_df(spark, rows=BENCHMARK):
    return table(spark, "item_id long, text string", rows)


def test_flags_only_copies_and_consistent_variants(spark):
    rows = [(n, text) for n, (text, *_) in enumerate(CONTAMINATED_CASES)] + CLEAN_ROWS
    expected = [
        (n, True, item_ids, num_changed)
        for n, (_, item_ids, num_changed) in enumerate(CONTAMINATED_CASES)
    ]
    expected += [(doc_id, False, [], 0) for doc_id, _ in CLEAN_ROWS]
    result_df = detect_contamination(
        create_documents_df(spark, rows).coalesce(1), create_benchmark_df(spark)
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_drops_contaminated_rows_by_text_despite_duplicate_or_null_ids(spark):
    rows = [
        *CLEAN_ROWS,
        (None, BENCHMARK_ITEM),
        (907, BENCHMARK_ITEM),
        (5, SHORT_ITEM),
        (5, SHORT_ITEM),
    ]
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    )
    assert_same_rows(collect_documents(clean_df), CLEAN_ROWS)


def test_candidate_match_is_checked_against_all_items_sharing_a_template(spark):
    clause = "sells {} pens and {} books"
    template = f"a shop {clause} on the first morning and then {clause}"
    slot_values = {1: (4, 6, 4, 6), 2: (3, 5, 7, 9), 3: (11, 12, 13, 8)}
    benchmark_df = create_benchmark_df(
        spark, [(n, template.format(*slots)) for n, slots in slot_values.items()]
    )
    rows = [
        (1, template.format(11, 12, 13, 14)),
        (2, template.format(4, 6, 4, 6)),
        (3, template.format(2, 2, 2, 2)),
    ]
    expected = [(1, True, [2, 3], 4), (2, True, [1], 0), (3, False, [], 0)]
    assert_same_rows(
        collect_rows(
            detect_contamination(create_documents_df(spark, rows), benchmark_df)
        ),
        expected,
    )
    assert_same_rows(
        collect_documents(
            drop_contaminated(create_documents_df(spark, rows), benchmark_df)
        ),
        rows[2:],
    )


def test_shared_passage_matches_all_items_containing_it(spark):
    passage = random_text(1, 12)
    benchmark_df = create_benchmark_df(
        spark,
        [(1, f"{passage} {random_text(2, 5)}"), (2, f"{random_text(3, 5)} {passage}")],
    )
    result_df = detect_contamination(
        create_documents_df(spark, [(1, passage)]), benchmark_df
    )
    assert collect_rows(result_df) == [(1, True, [1, 2], 0)]


def test_slot_heavy_item_requires_full_template_match(spark):
    items = [
        (1, "Convert 5 km to miles and 3 kg to pounds"),
        (2, "add 1 kg 2 g and 3 kg 4 g and 5 kg 6 g"),
        (3, "1 kg 2 g 3 mg"),
    ]
    cases = [
        ("so Convert 8 km to miles and 9 kg to pounds please", [1], 2),
        ("Convert 8 km to miles and 8 km to miles", [], 0),
        ("add 11 kg 12 g and 13 kg 14 g and 15 kg 16 g", [2], 6),
        ("add 11 kg 12 g and 13 kg 14 g", [], 0),
        ("and 15 kg 16 g", [], 0),
        ("1 kg 2 g 3 mg", [3], 0),
        ("4 hours 5 minutes 6 seconds", [], 0),
    ]
    docs_df = create_documents_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)]
    ).coalesce(1)
    expected = [
        (n, bool(item_ids), item_ids, num_changed)
        for n, (_, item_ids, num_changed) in enumerate(cases)
    ]
    assert_same_rows(
        collect_rows(detect_contamination(docs_df, create_benchmark_df(spark, items))),
        expected,
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert detect_contamination(
        create_documents_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
    result_df = detect_contamination(
        create_documents_df(spark, [(1, BENCHMARK_ITEM), (2, None)]),
        create_benchmark_df(spark, []),
    )
    assert sorted(collect_rows(result_df)) == [(1, False, [], 0), (2, False, [], 0)]
