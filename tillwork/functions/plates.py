"""Russian vehicle plates: a letter, three digits and two letters, then a region code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve uppercase Cyrillic letters allowed on plates, and their Latin homoglyphs.
PLATE_LETTERS = "АВЕКМНОРСТУХ"
LATIN_HOMOGLYPHS = "ABEKMHOPCTYX"

# User-facing validation messages for a valid plate (number, region) and an invalid one.
VALID_MESSAGE = "Номер %s валиден. Регион: %s."
INVALID_MESSAGE = "Номер не валиден"

NUMBER_LENGTH = 6
MAX_REGION_LENGTH = 3
SEPARATORS = " \t\r\n-"

_LETTER = f"[{PLATE_LETTERS}]"
_DIGIT = r"\p{Nd}"
_PLATE = f"{_LETTER}{_DIGIT}{{3}}{_LETTER}{{2}}{_DIGIT}{{2,3}}"
_WORD_CHARS = r"\p{L}\p{Nd}"


def is_valid_plate(text: Column) -> Column:
    """Check that the entire, untrimmed ``text`` is a plate. Accepts Unicode digits. Never null."""
    return text.isNotNull() & text.rlike(rf"\A{_PLATE}\z")


def plate_number(plate: Column) -> Column:
    """Extract the part of a valid plate before the region code."""
    return F.substring(plate, 1, NUMBER_LENGTH)


def plate_region(plate: Column) -> Column:
    """Extract the region code of a valid plate, preserving leading zeros."""
    return F.substring(plate, NUMBER_LENGTH + 1, MAX_REGION_LENGTH)


def parse_plate(text: Column) -> Column:
    """Parse ``text`` into a struct of ``number`` and ``region``, or null for an invalid plate."""
    parsed_plate = F.struct(
        plate_number(text).alias("number"), plate_region(text).alias("region")
    )
    return F.when(is_valid_plate(text), parsed_plate)


def plate_message(parsed_plate: Column) -> Column:
    """Build the validation message for a ``parse_plate`` result."""
    prefix, middle, suffix = map(F.lit, VALID_MESSAGE.split("%s"))
    valid_message = F.concat(
        prefix, parsed_plate["number"], middle, parsed_plate["region"], suffix
    )
    return F.when(parsed_plate.isNotNull(), valid_message).otherwise(INVALID_MESSAGE)


def clean_plate(text: Column) -> Column:
    """Strip separators and normalize Latin homoglyphs and lowercase letters to plate letters."""
    letter_variants = (
        LATIN_HOMOGLYPHS + LATIN_HOMOGLYPHS.lower() + PLATE_LETTERS.lower()
    )
    return F.translate(text, letter_variants + SEPARATORS, PLATE_LETTERS * 3)


def find_plates(text: Column) -> Column:
    """Return an array of the plates that appear as whole words in ``text``."""
    # The separator is consumed because a lookbehind would see only half of a surrogate pair.
    return F.regexp_extract_all(
        text, F.lit(rf"(?:\A|[^{_WORD_CHARS}])({_PLATE})(?![{_WORD_CHARS}])"), 1
    )
