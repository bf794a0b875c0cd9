"""Candidate span generation for PII detection.

Base rules match unambiguous formats. Candidate rules favor recall: they emit every span that resembles a number,
address or secret, including overlapping matches, and leave classification to a model.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from copydesk.llm.corpus import select_key_and_text

CONTEXT_CHARS = 32
BATCH_ROWS = 10_000
SPAN_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "is_base": pa.bool_(),
        "checks_out": pa.bool_(),
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
    }
)


def extract_digits(value: str) -> list[int]:
    return [ord(char) - ord("0") for char in value if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
    return bool(digits) and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(value: str) -> bool:
    return 16 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


@dataclass(frozen=True)
class SpanRule:
    kind: str
    hint: str
    """Cheap prefilter regex, run by Arrow on the whole batch first. Must match every text that `pattern` matches."""
    pattern: str
    check: Callable[[str], bool] = bool
    """Match validator. Base matches that fail it are dropped; for candidates, the result is a model feature."""


# The lookbehinds do not affect the results. They avoid retrying a long non-matching run at every character.
BASE_RULES = (
    SpanRule(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    ),
    SpanRule(
        "ip", r"\.[0-9]+\.[0-9]+\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip
    ),
    SpanRule("card", r"[0-9](?:[ -]?[0-9]){15}", r"[0-9](?:[ -]?[0-9])++", _is_card),
    SpanRule(
        "phone",
        r"\+[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
)


def _digit_groups_pattern(n_groups: int) -> str:
    """Build a regex for `n_groups` single-space-separated digit groups, each allowing parentheses, dots and dashes."""
    group = r"\(?[0-9][0-9().-]{0,24}"
    return rf"(?<![\w+(.-])\+?(?:{group} ){{{n_groups - 1}}}{group}[0-9](?![\w@]|[.-][0-9])"


CANDIDATE_RULES = (
    *[
        SpanRule(
            "number",
            r"[0-9](?:[ ().-]*[0-9]){3}",
            _digit_groups_pattern(n),
            lambda value: passes_luhn(extract_digits(value)),
        )
        for n in range(1, 7)
    ],
    SpanRule(
        "account",
        "[A-Z]{2}[0-9]{2}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    SpanRule(
        "host",
        ":[0-9A-Fa-f]{0,4}:",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
    ),
    SpanRule(
        "mailbox",
        r"@|[\[(]at[\])]| dot ",
        r"(?<![\w.%+-])[\w.%+-]{1,64}+(?: ?(?:@|\[at\]|\(at\)) ?| at (?=[\w-]{1,63}+ dot ))"
        r"[\w-]{1,63}+(?:(?:\.| dot | ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,8}",
    ),
    SpanRule(
        "secret",
        "[=:]",
        r"""(?<=\w["']? ?[=:] ?["']?)[^\s"',;&=:/][^\s"',;&=:]{4,}[^\s"',;&=:.]={0,2}""",
    ),
    SpanRule(
        "secret",
        r"[A-Z_]{16}|[0-9][\w+/-]{8}|[\w+/-]{8}[0-9]",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9]|[A-Z_]{16})(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{16,}+={0,2}(?![\w@])",
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in BASE_RULES + CANDIDATE_RULES))
MIN_CANDIDATE_CHARS = 6


def generate_candidate_spans(documents: DataFrame) -> DataFrame:
    """Return one `key`-only row per input row, plus one keyed row per base or candidate span in its full text.

    Offsets are in code points, and `end` is exclusive. `before` and `after` hold the context around `value`.
    """
    texts = select_key_and_text(documents)
    return texts.mapInArrow(
        _generate_candidate_batches,
        StructType([texts.schema["key"], *from_arrow_schema(SPAN_SCHEMA)]),
    )


def _generate_candidate_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    names = ["key", *SPAN_SCHEMA.names]
    dtypes = SPAN_SCHEMA.types
    for batch in batches:
        yield pa.record_batch(
            [batch["key"], *[pa.nulls(len(batch), dtype) for dtype in dtypes]], names
        )
        spans = _match_spans(batch["text"])
        while chunk := list(islice(spans, BATCH_ROWS)):
            row_indices, *columns = zip(*chunk)
            yield pa.record_batch(
                [batch["key"].take(list(row_indices)), *map(pa.array, columns, dtypes)],
                names,
            )


def _match_spans(texts: pa.Array) -> Iterator[tuple]:
    hints = {rule.hint for rule in BASE_RULES + CANDIDATE_RULES}
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in hints
    }
    for rule in BASE_RULES + CANDIDATE_RULES:
        pattern = regex.compile(rule.pattern)
        is_base = rule in BASE_RULES
        for row_index in rows_by_hint[rule.hint]:
            text = texts[row_index].as_py()
            for match in pattern.finditer(text, overlapped=not is_base):
                (start, end), is_valid = match.span(), rule.check(match[0])
                if is_valid if is_base else end - start >= MIN_CANDIDATE_CHARS:
                    before = text[max(start - CONTEXT_CHARS, 0) : start]
                    after = text[end : end + CONTEXT_CHARS]
                    yield row_index, rule.kind, start, end, is_base, is_valid, before, match[
                        0
                    ], after
