"""Personal data in texts: fixed patterns, and further mentions found by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, card and phone numbers that are written out
in full.  Later mentions are often shorter, such as a phone number without its country
code or an address's user name.  A conditional random field labels them: mentions are its
nodes, neighbours in the text are linked, and so are distant mentions that share their last
digits or a user name.  Loopy message passing carries the labels of certain mentions over
these links, so that one text calls equal things by one label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,base:boolean>>"
_USER_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:(?:[ .-]|\)[ -]?| \()?[0-9])++")
_NAME = re.compile(r"[A-Za-z0-9._%+-]++")
_NO_DIGIT = re.compile(r"[^0-9]+")
_SHARED_DIGITS = 7

Span = tuple[int, int, int]


@dataclass(frozen=True)
class Potentials:
    """Logarithms of the field's potentials."""

    certain: float = 12.0  # a mention that a pattern found keeps its label
    nothing: float = 2.0  # any other mention is no personal data unless links say so
    same_mention: float = 4.0  # equal labels of linked distant mentions
    neighbours: float = 0.1  # equal labels of neighbours in the text


def _passes_luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind (its place in ``KINDS``), start and end of all that the patterns find, kind by kind."""
    found, done = [], 0
    for match in _AT_DOMAIN.finditer(text):
        user = match.start()
        while user > done and text[user - 1] in _USER_CHARACTERS:
            user -= 1
        if user < match.start():
            found.append((0, user, match.end()))
            done = match.end()
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in match[0].split("."))):
            found.append((1, *match.span()))
    for match in _DIGITS.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *match.span()))
    for match in _PHONE.finditer(text):
        if 8 <= len(_NO_DIGIT.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


def _mentions(text: str, spans: list[Span]) -> list[tuple[int, int, int, str, int]]:
    """Start, end, label + 1 if certain (else 0), shared key and possible label of all mentions, in text order."""
    found, users = [], set()
    for kind, start, end in spans:
        if kind == 0:
            key = text[start:end].partition("@")[0].lower()
            users.add(key)
        else:
            key = _NO_DIGIT.sub("", text[start:end])[-_SHARED_DIGITS:]
        found.append((start, end, kind + 1, key, kind))
    for match in _NUMBER.finditer(text):
        digits = _NO_DIGIT.sub("", match[0])
        if _SHARED_DIGITS <= len(digits) <= 19:
            found.append((*match.span(), 0, digits[-_SHARED_DIGITS:], 3 if len(digits) <= 15 else 2))
    # A user name without a digit may be an ordinary word.
    users = {u for u in users if any(c.isdigit() for c in u)}
    for match in _NAME.finditer(text) if users else ():
        key = match[0].rstrip(".").lower()
        if key in users:
            found.append((match.start(), match.start() + len(key), 0, key, 0))
    found.sort(key=lambda m: (m[0], -m[2]))
    kept, end = [], 0
    certain = sorted((start, end) for _, start, end in spans)
    starts = np.array([c[0] for c in certain])
    for mention in found:
        if not mention[2]:
            near = int(np.searchsorted(starts, mention[1])) - 1
            if mention[0] < end or any(c[1] > mention[0] for c in certain[max(near - 3, 0) : near + 1]):
                continue
            end = mention[1]
        kept.append(mention)
    return kept


def label_field(unary: np.ndarray, a: np.ndarray, b: np.ndarray, bonus: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Likeliest label of each node after loopy sum-product message passing.

    ``unary`` has log potentials (nodes x labels); the edges ``a[k]`` - ``b[k]`` add
    ``bonus[k]`` where both ends have the same label.
    """
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
    gain = np.expm1(np.concatenate([bonus, bonus]))[:, None]
    messages = np.zeros((len(source), unary.shape[1]))
    belief = unary
    for _ in range(rounds):
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        fresh = np.log(sent.sum(axis=1, keepdims=True) + gain * sent)
        fresh -= fresh.max(axis=1, keepdims=True)
        settled = len(fresh) == 0 or np.abs(fresh - messages).max() < 1e-6
        messages = 0.5 * messages + 0.5 * fresh
        belief = unary.copy()
        np.add.at(belief, target, messages)
        if settled:
            break
    return belief.argmax(axis=1)


def linked_spans(texts: list[str], certain: list[list[Span]], potentials: Potentials) -> list[list[Span]]:
    """Spans of each text that only the random field finds."""
    found: list[list[Span]] = [[] for _ in texts]
    nodes, edges = [], []
    for row, (text, spans) in enumerate(zip(texts, certain)):
        # Labels spread from certain mentions only.
        mentions = _mentions(text, spans) if spans else []
        if len(mentions) == len(spans):
            continue
        last: dict[str, int] = {}
        for k, mention in enumerate(mentions):
            node = len(nodes)
            if k:
                edges.append((node - 1, node, potentials.neighbours))
            if mention[3] in last:
                edges.append((last[mention[3]], node, potentials.same_mention))
            last[mention[3]] = node
            nodes.append((row, *mention))
    if not nodes:
        return found
    unary = np.full((len(nodes), len(KINDS) + 1), -potentials.certain)
    for k, (_, _, _, label, _, possible) in enumerate(nodes):
        unary[k, label] = potentials.certain if label else potentials.nothing
        if not label:
            unary[k, possible + 1] = 0
    a, b, bonus = map(np.array, zip(*edges))
    for (row, start, end, label, _, _), chosen in zip(nodes, label_field(unary, a, b, bonus).tolist()):
        if chosen and not label:
            found[row].append((chosen - 1, start, end))
    return found


def _all_spans(texts: pa.Array, potentials: Potentials) -> tuple[np.ndarray, list[str], list[list[tuple[int, int, int, bool]]]]:
    """Rows with a digit or an at sign, their texts and their spans, by kind and start."""
    rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False).to_numpy(zero_copy_only=False))
    some = texts.take(pa.array(rows)).to_pylist()
    certain = [pattern_spans(text) for text in some]
    more = linked_spans(some, certain, potentials)
    spans = [sorted([(*s, True) for s in base] + [(*s, False) for s in added]) for base, added in zip(certain, more)]
    return rows, some, spans


def find_personal_data(docs: DataFrame, potentials: Potentials = Potentials()) -> DataFrame:
    """``docs`` with the column ``spans``: kind, start, end and base of all personal data in ``text``.

    Starts and ends count code points, the end exclusive; ``base`` is true for what a
    pattern found and false for what the random field added.  Spans are ordered by kind (as
    in ``KINDS``) and start.  A NULL or empty text has none.  All rows and columns stay; a
    column named ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    text = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("spans", _span_type())])
    kind_type = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            rows, _, spans = _all_spans(batch.column(text), potentials)
            for row, own in zip(rows.tolist(), spans):
                found[row] = [{"kind": KINDS[k], "start": s, "end": e, "base": b} for k, s, e, b in own]
            columns = [*batch.columns, pa.array(found, pa.list_(kind_type))]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "spans"])

    return docs.mapInArrow(find, schema)


def _span_type():
    return StructType.fromDDL(f"spans {SPAN_TYPE}")["spans"].dataType


def mask_personal_data(docs: DataFrame, potentials: Potentials = Potentials()) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, such as ``<email>``.

    Where spans overlap, the first one names the whole.  All rows and columns stay.
    """
    text = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, texts, spans = _all_spans(batch.column(text), potentials)
            changed = []
            for own, found in zip(texts, spans):
                parts, end = [], 0
                for start, stop, kind in sorted((s, e, k) for k, s, e, _ in found):
                    if start >= end:
                        parts += [own[end:start], f"<{KINDS[kind]}>"]
                    end = max(end, stop)
                changed.append("".join([*parts, own[end:]]))
            hit = np.zeros(batch.num_rows, bool)
            hit[rows] = True
            column = batch.column(text)
            masked = pc.replace_with_mask(column, pa.array(hit), pa.array(changed, column.type))
            yield batch.set_column(text, batch.schema.field(text), masked)

    return docs.mapInArrow(mask, docs.schema)


def list_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
