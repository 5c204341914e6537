"""Extract identifier mentions and their surrounding context from text."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.common.expressions import let
from shelfcast.llm.common.frames import document_key

DISCOVERED = "id"

_CONTEXT_CHARACTERS = 64
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_WORD, _GAP = r"\p{L}++", r"\P{L}{0,6}+"

# Field names that indicate a credential or personal identifier, regardless of the value's format.
_LABELS = (
    "password",
    "passwd",
    "passphrase",
    "secret",
    "token",
    "(?:api|access|private|secret)[ _-]?key",
    "passport",
    "ssn",
    "iban",
)
_ASSIGNMENT_PATTERN = (
    rf"""(?i)(?<!\p{{L}})(?:{"|".join(_LABELS)})["']?\h*+[:=]\h*+["']?\z"""
)


def hash_identifier(value: Column) -> Column:
    """Hash an identifier's text into its ``instance`` key."""
    return F.xxhash64(value).alias("instance")


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    weighted_digits = F.transform(
        F.split(F.reverse(_extract_digits(value)), ""), apply_luhn_weight
    )
    luhn_sum = F.aggregate(weighted_digits, F.lit(0), lambda acc, digit: acc + digit)
    return F.length(_extract_digits(value)).between(12, 19) & (luhn_sum % 10 == 0)


def _is_candidate_identifier(value: Column) -> Column:
    return (F.length(value) >= 6) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 2)
    )


@dataclass(frozen=True)
class _Recognizer:
    """The regex, substring prefilter (``needs``) and validator for one kind of identifier."""

    kind: str
    pattern: str
    needs: str
    is_valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
_RECOGNIZERS = (
    _Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    _Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda value: value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
    ),
    _Recognizer("card", r"[0-9](?:[\x20-]?[0-9])++", "", _is_valid_card_number),
    _Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "+",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    # Match any token containing a digit or an at sign, allowing spaces between digits.
    _Recognizer(
        DISCOVERED,
        r"(?<![\w@+./-])(?=[A-Za-z_+./-]*+[0-9@])"
        r"[\w@+]++(?:(?:[./-]|(?<=[0-9])\)?\x20(?=[0-9]))[\w@+]++)*+",
        "",
        _is_candidate_identifier,
    ),
)

SEED_KINDS = tuple(
    recognizer.kind for recognizer in _RECOGNIZERS if recognizer.kind != DISCOVERED
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return a row for each valid seed, and each candidate that is labelled or overlaps no seed.

    Each row has ``doc``, ``kind``, ``start`` and exclusive ``end`` in code points, plus:

    - ``instance``: a hash of the identifier's text.
    - ``patterns``: the patterns formed by the surrounding words.
    - ``labelled``: whether it follows a sensitive field name, as in ``password = ...``.
    - ``context``: a hash of the three columns above.
    """
    text = F.col("text")
    matches = docs.filter(text.rlike("[0-9@]")).select(
        document_key(),
        F.inline(
            F.concat(
                *(_extract_matches(text, recognizer) for recognizer in _RECOGNIZERS)
            )
        ),
    )
    # The steps below reuse one shuffle by document. Rows are deduplicated before and after it.
    match_window = Window.partitionBy("doc", "kind").orderBy("ordinal")
    valid_spans = (
        matches.repartition("doc")
        .distinct()
        .withColumn("end", F.sum(F.col("skipped") + F.col("length")).over(match_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .filter("valid")
    )
    is_seed = F.col("kind") != DISCOVERED
    doc_window = Window.partitionBy("doc")
    last_seed_end = F.max(F.when(is_seed, F.col("end"))).over(
        doc_window.orderBy("start")
    )
    next_seed_start = F.min(F.when(is_seed, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = (last_seed_end > F.col("start")) | (next_seed_start < F.col("end"))
    context_cols = ["instance", "patterns", "labelled"]
    return (
        valid_spans.withColumn("touches", F.coalesce(overlaps_seed, F.lit(False)))
        .filter(is_seed | F.col("labelled") | ~F.col("touches"))
        .select(
            "doc",
            "kind",
            "start",
            "end",
            *context_cols,
            F.xxhash64(*context_cols).alias("context"),
        )
    )


def _extract_matches(text: Column, recognizer: _Recognizer) -> Column:
    """Extract each match with the length of its preceding gap, so a running sum gives its offset."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, ordinal: F.struct(
                F.lit(recognizer.kind).alias("kind"),
                ordinal.alias("ordinal"),
                F.length(gaps[ordinal]).alias("skipped"),
                F.length(value).alias("length"),
                recognizer.is_valid(value).alias("valid"),
                hash_identifier(value),
                _context_patterns(gaps[ordinal], gaps[ordinal + 1]).alias("patterns"),
                _left_context(gaps[ordinal])
                .rlike(_ASSIGNMENT_PATTERN)
                .alias("labelled"),
            ),
        )

    def add_context(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, recognizer.pattern))
        return let(gaps, lambda bound_gaps: build_match_structs(values, bound_gaps))

    prefiltered_text = F.when(text.contains(recognizer.needs), text).otherwise("")
    return let(
        F.regexp_extract_all(prefiltered_text, F.lit(recognizer.pattern), 0),
        add_context,
    )


def _left_context(before: Column) -> Column:
    return F.right(before, F.lit(_CONTEXT_CHARACTERS))


def _context_patterns(before: Column, after: Column) -> Column:
    """Build the context patterns for a match, using ``<>`` as its placeholder.

    The patterns cover one word before, two words before, one on each side, and two words after.
    """
    left = F.lower(_left_context(before))
    right = F.lower(F.left(after, F.lit(_CONTEXT_CHARACTERS)))

    def build_pattern(words_before: int, words_after: int) -> Column:
        leading = F.regexp_substr(
            left, F.lit(rf"(?<!\p{{L}}){(_WORD + _GAP) * words_before}\z")
        )
        trailing = F.regexp_substr(right, F.lit(rf"\A{(_GAP + _WORD) * words_after}"))
        prefix = F.concat(leading, F.lit("<>")) if words_before else F.lit("<>")
        return F.concat(prefix, trailing) if words_after else prefix

    return F.array_compact(
        F.array(
            build_pattern(1, 0),
            build_pattern(2, 0),
            build_pattern(1, 1),
            build_pattern(0, 2),
        )
    )
