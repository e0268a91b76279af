"""Tests for license plate validation, repair and search. All plates are synthetic."""

from tests.support import apply_column_function, as_multiset, make_df
from tillwork.functions.plates import clean_plate, find_plates, is_valid_plate
from tillwork.operators.plates import region_summary, repair_plates, validate_plates

LATIN_B = "\N{LATIN CAPITAL LETTER B}"


def test_validate_plates_returns_components_and_message():
    expected = [
        ("А222ВС96", True, "А222ВС", "96", "Номер А222ВС валиден. Регион: 96."),
        ("Х001ХХ001", True, "Х001ХХ", "001", "Номер Х001ХХ валиден. Регион: 001."),
        ("АБ22ВВ193", False, None, None, "Номер не валиден"),
        (None, False, None, None, "Номер не валиден"),
    ]
    plates = make_df("plate string", [row[:1] for row in expected])
    assert as_multiset(validate_plates(plates, "plate")) == as_multiset(expected)


def test_validation_requires_exact_format_without_normalization():
    texts = [f"А222{LATIN_B}С96", "а222вс96", " А222ВС96", "А222ВС96\n"]
    texts += ["А222ВС9", "А222ВС9999", ""]
    assert apply_column_function(is_valid_plate, texts) == [False] * len(texts)


def test_validation_accepts_unicode_decimal_digits():
    assert apply_column_function(is_valid_plate, ["А٢٢٢ВС٩٦", "А²²²ВС96"]) == [
        True,
        False,
    ]


def test_clean_plate_normalizes_only_homoglyphs_case_and_separators():
    assert apply_column_function(clean_plate, ["a 222-Bс\t96\r\n", "бz_."]) == [
        "А222ВС96",
        "бz_.",
    ]


def test_find_plates_matches_whole_words_only():
    texts = ["А222ВС96,М777ОР199_А222ВС96", "xА222ВС96 А222ВС96я А222ВС9612 1А222ВС96"]
    assert apply_column_function(find_plates, texts) == [
        ["А222ВС96", "М777ОР199", "А222ВС96"],
        [],
    ]


def test_region_summary_deduplicates_reads_and_breaks_ties_by_first_read():
    reads = make_df("plate_reads", [(2, "А111АА96"), (2, "А111АА96"), (1, "Х111ХХ96")])
    assert as_multiset(region_summary(reads)) == as_multiset(
        [("96", 2, 2, "Х111ХХ96", 1)]
    )


def test_repair_is_confirmed_only_by_matching_valid_read():
    reads = make_df("plate_reads", enumerate(["А222ВС96", "a222bc96", "a222bc97", "?"]))
    assert as_multiset(repair_plates(reads)) == as_multiset(
        [
            ("a222bc96", 1, "А222ВС96", True),
            ("a222bc97", 1, "А222ВС97", False),
            ("?", 1, None, False),
        ]
    )
