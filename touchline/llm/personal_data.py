"""Row-wise PII detection and masking using only built-in Spark functions, without a shuffle.

A recognizer's regular expression finds leftmost, non-overlapping candidate spans. Its validator, such as the
Luhn or mod-97 checksum, checks each one; a failing candidate is dropped, not shortened. Nearby context words
then raise the score and negative context words lower it, which resolves kinds that are ambiguous by format.

Null and empty texts have no spans, and a null text stays null. Rows are processed independently, so ids and
duplicates do not matter. The patterns have bounded backtracking, so very long texts take roughly linear time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import let, prefix_sums, total, with_text

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
MIN_SCORE = 0.5

CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

# Words suggesting that a number or code identifies an object rather than a person.
NEGATIVE_CONTEXT_WORDS = (
    "checksum",
    "commit",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "version",
)

# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

# Decoding strips one leading byte order mark, so one is prepended to each slice to preserve its content.
_UTF32_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one ``kind`` of PII.

    ``hint`` is a cheaper prefilter regex; every match of ``pattern`` must contain a match of it.
    ``score`` is the base score of a validated span with no ``context`` words nearby.
    """

    kind: str
    pattern: str
    hint: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = F.isnotnull


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of ``number`` end in a valid Luhn check digit."""
    digits = F.split(F.reverse(_extract_digits(number)), "").cast("array<int>")
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        total(
            F.transform(
                weighted, lambda value: F.when(value > 9, value - 9).otherwise(value)
            )
        )
        % 10
        == 0
    )


def passes_mod_97(account: Column) -> Column:
    """Return whether a bank account number has valid ISO 7064 mod-97 check digits."""
    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, v: (acc * F.when(v > 9, 100).otherwise(10) + v) % 97,
        )
        == 1
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _has_phone_length(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(9, 15)


def _is_valid_ssn(number: Column) -> Column:
    return ~number.rlike("^(?:000|666|9)|-00-|-0000$")


def _looks_random(code: Column) -> Column:
    return F.regexp_count(code, F.lit("[0-9][A-Za-z]")) >= 2


def _iban_pattern() -> str:
    patterns = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint="@",
    score=0.9,
    context=("contact", "email", "mail", "mailto", "write"),
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    hint="[0-9]",
    score=0.75,
    context=("address", "client", "host", "ip", "server"),
    confirm=_has_valid_octets,
)
CARD = Recognizer(
    "card",
    r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    hint="[0-9]",
    score=0.8,
    context=("card", "credit", "cvv", "debit", "expires", "payment"),
    confirm=passes_luhn,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    hint="[0-9]",
    score=0.75,
    context=("call", "cell", "fax", "mobile", "phone", "tel", "telephone"),
    confirm=_has_phone_length,
)
IBAN = Recognizer(
    "iban",
    _iban_pattern(),
    hint="[0-9]",
    score=0.9,
    context=("account", "bank", "iban", "transfer"),
    confirm=passes_mod_97,
)
SOCIAL_SECURITY_NUMBER = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
    hint="[0-9]",
    score=0.3,
    context=("social security", "ssn", "taxpayer"),
    confirm=_is_valid_ssn,
)
LOCAL_PHONE = Recognizer(
    "local_phone",
    r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])(?<![0-9+][ .-]?\(?[0-9]{3}\)?[ .-]?)[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    hint="[0-9]",
    score=0.3,
    context=PHONE.context,
)
SECRET = Recognizer(
    "secret",
    r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+={0,2}",
    hint="[0-9]",
    score=0.3,
    context=("apikey", "authorization", "bearer", "key", "password", "secret", "token"),
    confirm=_looks_random,
)
ACCESS_KEY = Recognizer(
    "access_key",
    r"(?<![A-Za-z0-9])A[KS]IA[A-Z0-9]{16}(?![A-Za-z0-9])",
    hint="IA",
    score=0.8,
    context=SECRET.context,
)
RECOGNIZERS = (
    EMAIL,
    IP_ADDRESS,
    CARD,
    PHONE,
    IBAN,
    SOCIAL_SECURITY_NUMBER,
    LOCAL_PHONE,
    SECRET,
    ACCESS_KEY,
)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the validated spans that score at least ``min_score``, ordered by recognizer and then by start.

    ``start`` and ``end`` are zero-based code point offsets, with ``end`` exclusive. Different kinds may overlap.
    """
    hints = list(dict.fromkeys(recognizer.hint for recognizer in recognizers))

    def find_spans(hint_matches: Column) -> Column:
        by_kind = (
            F.when(hint_matches[hints.index(r.hint)], _find_candidate_spans(text, r))
            for r in recognizers
        )
        return F.flatten(F.array_compact(F.array(*by_kind)))

    scored_spans = let(F.array(*(text.rlike(hint) for hint in hints)), find_spans)
    return F.filter(scored_spans, lambda span: span["score"] >= min_score).cast(
        SPANS_TYPE
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with its kind, such as ``<EMAIL>``. Overlapping spans merge into the first."""

    def replace_spans(state: Column) -> Column:
        sorted_spans = state["ordered"]
        ends = state["ends"]
        utf32 = state["wide"]

        def build_segment(span: Column, i: Column) -> Column:
            """Return the gap before ``span`` plus its label, or null if one of the ``i`` earlier spans overlaps it."""
            label = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                ends[i] <= span["start"],
                F.concat(_slice(utf32, ends[i], span["start"]), label),
            )

        suffix = _slice(utf32, F.element_at(ends, -1), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, build_segment), ""), suffix
        )

    def apply_masks(pii_spans: Column) -> Column:
        starts = F.transform(
            pii_spans,
            lambda span: F.struct(
                span["start"].alias("start"), span["kind"].alias("kind")
            ),
        )
        state = F.struct(
            F.sort_array(starts).alias("ordered"),
            F.array_prepend(F.sort_array(pii_spans["end"]), 0).alias("ends"),
            F.encode(text, "UTF-32").alias("wide"),
        )
        return F.when(F.size(pii_spans) > 0, let(state, replace_spans)).otherwise(text)

    return let(spans, apply_masks)


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Mask PII in the ``text`` column of ``docs``."""
    text = F.col("text")
    return with_text(
        docs, mask_spans(text, detect_pii_spans(text, recognizers, min_score))
    )


def _find_candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """Return a scored span for each valid match and null for each invalid one, or null if nothing matches.

    Spark does not return match positions, so they are computed from the cumulative lengths of matches and gaps.
    Context is taken from the full text so that it can extend past neighboring matches.
    """

    def locate_matches(matches: Column, gaps: Column, utf32: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            start = end - F.length(matches[i])
            before = _slice(
                utf32, F.greatest(start - CONTEXT_CHARACTERS, F.lit(0)), start
            )
            after = _slice(utf32, end, end + CONTEXT_CHARACTERS)
            score = let(
                F.concat_ws(" ", before, after),
                lambda context: _score_with_context(context, recognizer),
            )
            fields = (
                F.lit(recognizer.kind).alias("kind"),
                start.alias("start"),
                end.alias("end"),
            )
            return F.when(
                recognizer.confirm(matches[i]), F.struct(*fields, score.alias("score"))
            )

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(prefix_sums(segment_lengths), build_span)

    def to_spans(matches: Column) -> Column:
        state = F.struct(
            F.split(text, recognizer.pattern).alias("gaps"),
            F.encode(text, "UTF-32").alias("wide"),
        )
        return F.when(
            F.size(matches) > 0,
            let(state, lambda s: locate_matches(matches, s["gaps"], s["wide"])),
        )

    return let(F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), to_spans)


def _slice(utf32: Column, start: Column, end: Column) -> Column:
    """Decode a substring of UTF-32 text. The fixed four-byte width allows indexing without scanning the text."""
    slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(_UTF32_MARK), slice_bytes), "UTF-32")


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(
            f"(?i)(?<![a-z])(?:{'|'.join(words) or '(?!)'})(?![a-z])"
        ).cast("int")

    delta = CONTEXT_BOOST * contains_any(
        recognizer.context
    ) - CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
    return F.round(F.least(F.lit(1.0), recognizer.score + delta), 2)
