"""Per-object CSV text helpers that run inside Arrow-batched Spark tasks.

The dialect: UTF-8 text (invalid bytes become U+FFFD, a leading byte-order mark
is dropped); records end at LF or CRLF outside double quotes; fields split at
commas outside quotes; a field's surrounding quotes are removed and ``""``
inside them is one quote; line breaks inside quotes, CR included, stay in the
value. Records with no characters are skipped and counted as blank. The first
remaining record is the header.

Each function handles one object body (bounded in size); Spark distributes the
objects over tasks.
"""

from __future__ import annotations

import re

_DELIM = re.compile(r"[,\n]")


def decode_body(body: bytes) -> tuple[str, bool]:
    """Return ``(text, bad_utf8)`` for a body; the byte-order mark is removed."""
    try:
        text = body.decode("utf-8")
        bad = False
    except UnicodeDecodeError:
        text = body.decode("utf-8", errors="replace")
        bad = True
    if text.startswith("\ufeff"):
        text = text[1:]
    return text, bad


def ends_inside_quotes(line: bytes, inside: bool) -> bool:
    """Whether a quoted value is open after ``line``, given whether one is open before it."""
    if b'"' not in line:
        return inside
    pos = 0
    while True:
        if not inside and line[pos : pos + 1] == b'"':
            inside, pos = True, pos + 1
        if inside:
            pos = line.find(b'"', pos) + 1
            if not pos:
                return True
            if line[pos : pos + 1] == b'"':
                pos += 1
                continue
            inside = False
        pos = line.find(b",", pos) + 1
        if not pos:
            return False


def _quoted_line(text: str, pos: int, n: int, empty: str | None) -> tuple[list[str | None], int]:
    """Parse one record that contains a quote, starting at ``pos``.

    Returns the fields and the position after the record's terminator.
    """
    find = text.find
    fields: list[str | None] = []
    p = pos
    while True:
        parts: list[str] = []
        quoted = p < n and text[p] == '"'
        if quoted:
            p += 1
            while True:
                j = find('"', p)
                if j < 0:  # unterminated quote: the rest of the text is the value
                    parts.append(text[p:])
                    p = n
                    break
                parts.append(text[p:j])
                if j + 1 < n and text[j + 1] == '"':
                    parts.append('"')
                    p = j + 2
                    continue
                p = j + 1
                break
        m = _DELIM.search(text, p)
        k = n if m is None else m.start()
        tail = text[p:k]
        if k < n and text[k] == "\n" and tail.endswith("\r"):
            tail = tail[:-1]
        parts.append(tail)
        fields.append("".join(parts) or ("" if quoted else empty))
        if k >= n:
            return fields, n
        if text[k] == "\n":
            return fields, k + 1
        p = k + 1  # a comma: the next field starts


def split_records(text: str, empty: str | None = "") -> tuple[list[list[str | None]], int]:
    """Split decoded text into records of fields.

    Returns ``(records, n_blank)`` where ``records`` keeps the header first and
    ``n_blank`` counts skipped records with no characters. Fields that are empty and not
    quoted become ``empty``.
    """
    records: list[list[str | None]] = []
    n_blank = 0
    n = len(text)
    pos = 0
    find = text.find
    while pos < n:
        nl = find("\n", pos)
        end = n if nl < 0 else nl
        if find('"', pos, end) < 0:
            stop = end - 1 if nl >= 0 and end > pos and text[end - 1] == "\r" else end
            if stop == pos:
                n_blank += 1
            else:
                fields = text[pos:stop].split(",")
                records.append(fields if empty == "" else [f or empty for f in fields])
            pos = end + 1
            continue
        fields, pos = _quoted_line(text, pos, n, empty)
        records.append(fields)
    return records, n_blank


def unique_names(header: list[str]) -> list[str]:
    """Column names for header fields, renamed left to right.

    An empty name at position ``i`` becomes ``Unnamed: i``; a name whose lower
    case equals an earlier name's gets ``.k`` with the smallest ``k >= 1`` that
    makes it unique ignoring case. ``a,a,,B,b`` gives ``a, a.1, Unnamed: 2, B, b.1``.
    """
    seen: set[str] = set()
    out: list[str] = []
    for i, raw in enumerate(header):
        name = raw if raw != "" else f"Unnamed: {i}"
        if name.lower() in seen:
            k = 1
            while f"{name}.{k}".lower() in seen:
                k += 1
            name = f"{name}.{k}"
        seen.add(name.lower())
        out.append(name)
    return out
