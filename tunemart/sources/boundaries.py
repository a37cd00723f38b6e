"""Record boundary detection in CSV, XML and JSON blocks, for :mod:`~tunemart.sources.splitting`.

Records are not parsed here. Each format tracks only the syntax that affects where a record ends:
quotes, comments and brackets.
"""

import re
from collections.abc import Collection, Iterator
from typing import Any, Protocol

import numpy as np

from tunemart.operators.passes import register_pickle_by_value

register_pickle_by_value(__name__)

# Fragment kinds. A record that spans blocks takes the highest kind among its fragments.
SKIPPED, ROW, HEADER, LINE, ARRAY_ELEMENT, WRAPPED_ELEMENT, BROKEN = range(7)

# Keys under which exporters commonly nest an array of records.
RECORD_LIST_KEYS = ("data", "items", "records", "results", "rows", "tracks")


class RecordBoundaries(Protocol):
    """Record splitting rules for a file format. Summaries and states must be JSON-serializable."""

    # Every block except the first of a file starts with this text.
    separator: str
    # A fragment that contains only these characters is not a record.
    padding: str

    def summarize(self, data: bytes) -> dict:
        """Summarize a block independently of the preceding blocks.

        A file is UTF-8, unless its first summary specifies a single-byte ``encoding``.
        """

    def chain(self, summaries: list[dict]) -> Iterator[tuple[Any, bool]]:
        """Yield each block's initial state and whether the block contains a record boundary."""

    def cut(self, data: bytes, state: Any) -> tuple[np.ndarray, np.ndarray]:
        """Return the alternating end and start offsets between fragments, and their kinds."""


class CsvBoundaries:
    """Split rows at unquoted line breaks. Only a field's first character can open a quote."""

    separator, padding = "\n", ""

    _QUOTED = re.compile(rb'"(?<![^,\r\n]")[^"]*+(?:""[^"]*+)*+"?')

    def summarize(self, data: bytes) -> dict:
        scans = (self._line_ends(data, in_quotes) for in_quotes in (False, True))
        exit_states = [
            (in_quotes, len(line_ends) > 0) for line_ends, in_quotes in scans
        ]
        return {"exits": exit_states, "has_text": bool(data.strip(b"\r\n"))}

    def chain(self, summaries: list[dict]) -> Iterator[tuple[Any, bool]]:
        in_quotes, seen_text = False, False
        for summary in summaries:
            state = in_quotes, summary["has_text"] and not seen_text
            in_quotes, has_boundary = summary["exits"][in_quotes]
            seen_text |= summary["has_text"]
            yield state, has_boundary
        if in_quotes:
            raise ValueError("ends inside a quoted field.")

    def cut(self, data: bytes, state: list) -> tuple[np.ndarray, np.ndarray]:
        in_quotes, has_header = state
        line_ends, _ = self._line_ends(data, in_quotes)
        kinds = np.full(len(line_ends) + 1, ROW)
        if has_header:
            kinds[len(data) - len(data.lstrip(b"\r\n"))] = HEADER
        return _delimiters_to_bounds(line_ends), kinds

    def _line_ends(self, data: bytes, in_quotes: bool) -> tuple[np.ndarray, bool]:
        """Return the offsets of unquoted line breaks, and whether the block ends inside quotes."""
        text = (b'"' if in_quotes else b",") + data + b"\n"
        quote_bounds = [
            offset for field in self._QUOTED.finditer(text) for offset in field.span()
        ]
        byte_values = np.frombuffer(text, np.uint8)
        line_ends = np.flatnonzero(
            (byte_values == ord("\n")) | (byte_values == ord("\r"))
        )
        is_quoted = np.searchsorted(quote_bounds, line_ends, "right") % 2 == 1
        return line_ends[:-1][~is_quoted[:-1]] - 1, bool(is_quoted[-1])


class XmlBoundaries:
    """Split at the outermost row tags, ignoring comments, CDATA and processing instructions."""

    padding = ""

    _CLOSERS = {b"!--": "-->", b"![CDATA[": "]]>", b"?": "?>"}
    _FIRST_TAG = re.compile(
        rb"(?:\s|<!--.*?-->|<\?.*?\?>|<!DOCTYPE[^>]*>)*+<([^\s/>!?]+)", re.S
    )
    _ENCODING = re.compile(rb"""\s*<\?xml\s[^>]*?\bencoding\s*=\s*["']([\w.-]+)""")
    _OPENING = re.compile(rb"\s*+(?:<(?!\x00)|\Z)")

    def __init__(self, row_tag: str) -> None:
        self.separator = f"<{row_tag}"
        self._row_tag = row_tag
        name = re.escape(row_tag.encode())
        self._marks = re.compile(
            rb"""<(?:(!--|!\[CDATA\[|\?)|/?%s(?=[\s/>])(?:"[^"]*"|'[^']*'|[^>"'])*+>)"""
            % name
        )
        self._ending = re.compile(rb"(?:<(?!/?%s[\s/>])[^<]*|--|\?)>\Z" % name)

    def summarize(self, data: bytes) -> dict:
        exit_states = {}
        for terminator in ("", *self._CLOSERS.values()):
            _, levels, depth_delta, next_terminator = self._tags(data, terminator)
            exit_states[terminator] = (
                next_terminator,
                depth_delta,
                min(levels, default=None),
            )
        first_tag = self._FIRST_TAG.match(data)
        declaration = self._ENCODING.match(data)
        return {
            "exits": exit_states,
            "encoding": declaration
            and _get_single_byte_encoding(declaration[1].decode()),
            "is_markup": bool(self._OPENING.match(data)),
            "first_tag": first_tag and first_tag[1].decode(errors="replace"),
            "closes_root": bool(self._ending.search(data.rstrip(), data.rfind(b"<"))),
        }

    def chain(self, summaries: list[dict]) -> Iterator[tuple[Any, bool]]:
        if not summaries[0]["is_markup"]:
            raise ValueError("is not XML in UTF-8 or in an encoding of single bytes.")
        if summaries[0]["encoding"] and not self._row_tag.isascii():
            raise ValueError("must be UTF-8, as the row tag is not ASCII.")
        terminator, depth = "", 0
        for summary in summaries:
            next_terminator, depth_delta, min_level = summary["exits"][terminator]
            if min_level is not None and depth + min_level < 1:
                raise ValueError("closes a row that was never opened.")
            yield (terminator, depth), min_level == 1 - depth
            terminator = next_terminator
            depth = depth + depth_delta
        root = next(
            filter(None, (summary["first_tag"] for summary in summaries)), self._row_tag
        )
        if (
            terminator
            or depth
            or not (root == self._row_tag or summaries[-1]["closes_root"])
        ):
            raise ValueError("is cut off, or has a row that is never closed.")

    def cut(self, data: bytes, state: list) -> tuple[np.ndarray, np.ndarray]:
        terminator, depth = state
        offsets, levels, *_ = self._tags(data, terminator)
        bounds = [
            offset for offset, level in zip(offsets, levels) if depth + level == 1
        ]
        is_row = (np.arange(len(bounds) + 1) + (depth > 0)) % 2
        return np.repeat(bounds, 2), np.where(is_row, ROW, SKIPPED)

    def _tags(
        self, data: bytes, terminator: str
    ) -> tuple[list[int], list[int], int, str]:
        """Return row start and end offsets, their nesting levels, and the state after the block."""
        offsets, levels, depth, pos = [], [], 0, 0
        while (pos := data.find(terminator.encode(), pos)) >= 0:
            if not (token := self._marks.search(data, pos)):
                return offsets, levels, depth, ""
            pos = token.end()
            terminator = self._CLOSERS.get(token[1], "")
            is_end_tag = token[0].startswith(b"</")
            if not terminator and not is_end_tag:
                offsets.append(token.start())
                levels.append(depth := depth + 1)
            if is_end_tag or token[0].endswith(b"/>"):
                offsets.append(pos)
                levels.append(depth)
                depth -= 1
        return offsets, levels, depth, terminator


class JsonBoundaries:
    """Split JSON into lines, indented objects, or the elements of a top-level or wrapped array.

    See :func:`~tunemart.sources.json_files.read_json_records` for how ``layout`` and ``fields`` are
    used. A structural token's level is the nesting depth of the array or object it belongs to.
    """

    separator, padding = "{", " \t\r\n"

    _IS_MARK = bytes(byte in b'"[]{},:' for byte in range(256))
    _RISE = np.array([(byte in b"[{") - (byte in b"]}") for byte in range(256)])
    # Within a single JSON document, every line break is adjacent to a token that continues it.
    _NEW_LINE = re.compile(rb"\n(?<![\[{,:\n]\n)\n*+(?![,\]}:])(.?)")
    _NEXT_CHARACTER = re.compile(rb"\s*(.?)")

    def __init__(self, layout: str, fields: Collection[str]) -> None:
        self._layout = layout
        self._fields = {"ordinal", "id", *fields}

    def summarize(self, data: bytes) -> dict:
        compact = data.translate(None, b" \t\r").lstrip()
        line_break = self._NEW_LINE.search(compact)
        has_lines = bool(line_break and line_break[1])
        offsets, tokens = self._marks(data)
        quotes = offsets[tokens == ord('"')]
        shapes = []
        for in_string in (False, True):
            punct_offsets, punct_tokens, levels = self._punctuation(
                offsets, tokens, in_string
            )
            shapes.append(self._shape(punct_tokens, levels))
            if not has_lines:
                colons = punct_offsets[
                    (punct_tokens == ord(":")) & (levels == shapes[-1]["lowest"])
                ]
                shapes[-1] |= self._members(data, quotes, colons)
        return {
            "opening": compact[:1].decode("latin-1"),
            "is_indented": compact.startswith(b"{\n"),
            "has_lines": has_lines,
            "ends_line": bool(line_break),
            "has_break": b"\n" in data,
            "flips": len(quotes) % 2 == 1,
            "shapes": shapes,
        }

    def chain(self, summaries: list[dict]) -> Iterator[tuple[Any, bool]]:
        in_string, depth, entry_states = False, 0, []
        for summary in summaries:
            shape = summary["shapes"][in_string]
            entry_states.append((in_string, depth, shape))
            in_string, depth = in_string ^ summary["flips"], depth + shape["rise"]
        is_truncated = bool(in_string or depth)
        root_shapes = [
            shape for _, depth, shape in entry_states if shape["lowest"] == 1 - depth
        ]
        is_multi_root = sum(shape["n_opened"] for shape in root_shapes) > 1
        layout = self._layout_of(summaries, root_shapes, is_multi_root)
        if layout in ("lines", "record", "broken"):
            yield from (
                ([layout], layout == "lines" and s["has_break"]) for s in summaries
            )
            return
        if layout == "indented":
            for in_string, depth, shape in entry_states:
                has_boundary = shape["lowest"] == 1 - depth and shape["n_opened"] > 0
                yield (layout, in_string, 1 - depth), has_boundary
            return

        level = 1 if layout == "array" else 2
        is_open = False
        is_closed = False
        outer_kind = BROKEN if layout == "array" or is_multi_root else SKIPPED
        for block_number, (in_string, depth, shape) in enumerate(entry_states, start=1):
            ends_early = is_truncated and block_number == len(entry_states)
            state = (
                layout,
                in_string,
                level - depth,
                is_open,
                is_closed,
                outer_kind,
                ends_early,
            )
            is_open |= level - depth in shape["opened"]
            reaches_array_level = (
                shape["lowest"] is not None and shape["lowest"] <= level - depth
            )
            yield state, is_open and not is_closed and reaches_array_level
            is_closed |= is_open and level - depth in shape["closed"]

    def cut(self, data: bytes, state: list) -> tuple[np.ndarray, np.ndarray]:
        if state == ["lines"]:
            line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
            return _delimiters_to_bounds(line_ends), np.full(len(line_ends) + 1, LINE)
        if len(state) == 1:
            return np.empty(0), np.array([LINE if state == ["record"] else BROKEN])

        layout, in_string, level, *array_state = state
        offsets, tokens, levels = self._punctuation(*self._marks(data), in_string)
        offsets = offsets[levels == level]
        tokens = tokens[levels == level]
        if layout == "indented":
            starts = offsets[self._RISE[tokens] > 0]
            return np.repeat(starts, 2), np.full(len(starts) + 1, LINE)

        is_open, is_closed, outer_kind, ends_early = array_state
        opened = np.logical_or.accumulate(np.append(is_open, tokens == ord("[")))
        closed = np.logical_or.accumulate(
            opened & np.append(is_closed, tokens == ord("]"))
        )
        in_array = opened & ~closed
        is_delimiter = (in_array[:-1] != in_array[1:]) | (
            in_array[1:] & (tokens == ord(","))
        )
        element_kind = ARRAY_ELEMENT if layout == "array" else WRAPPED_ELEMENT
        bounds = _delimiters_to_bounds(offsets[is_delimiter])
        kinds = np.where(in_array, element_kind, outer_kind)
        kinds = kinds[np.append(True, is_delimiter)]
        if ends_early:
            # Include the preceding delimiter in the last fragment, so it is reported even if empty.
            kinds[-1] = BROKEN
            bounds[-1:] -= 1
        return bounds, kinds

    def _layout_of(
        self, summaries: list[dict], root_shapes: list[dict], is_multi_root: bool
    ) -> str:
        """Detect a file's layout; return ``record`` for a single record, ``broken`` if invalid."""
        arrays = [
            shape["first_list"] for shape in root_shapes if shape.get("first_list")
        ]
        if self._layout == "wrapped":
            return (
                "wrapped"
                if any(shape["has_list"] for shape in root_shapes)
                else "broken"
            )
        first_char = next(
            filter(None, (summary["opening"] for summary in summaries)), ""
        )
        if first_char == "[":
            return "array"
        if is_multi_root and next(s for s in summaries if s["opening"])["is_indented"]:
            return "indented"
        has_lines = summaries[-1]["has_lines"] or any(
            s["ends_line"] for s in summaries[:-1]
        )
        if first_char != "{" or has_lines or is_multi_root:
            return "lines"

        fields = {name for shape in root_shapes for name in shape["fields"]}
        name, first_array_char = arrays[0] if arrays else ("", "")
        if "ordinal" in fields or first_array_char not in ("{", "]"):
            return "record"
        if name not in RECORD_LIST_KEYS:
            return "record" if fields or first_array_char == "]" else "wrapped"
        if "id" in fields:
            raise ValueError(
                f"has both an id and a list called {name!r}; name its layout."
            )
        return "wrapped"

    def _marks(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and byte values of all unescaped quotes and structural characters."""
        masked = data.replace(b"\\\\", b"  ").replace(b'\\"', b"  ")
        offsets = np.flatnonzero(np.frombuffer(masked.translate(self._IS_MARK), bool))
        return offsets, np.frombuffer(data, np.uint8)[offsets]

    def _punctuation(
        self, offsets: np.ndarray, tokens: np.ndarray, in_string: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the tokens outside strings and add their levels, relative to the block's start."""
        is_quote = tokens == ord('"')
        is_structural = ~is_quote & (np.logical_xor.accumulate(is_quote) == in_string)
        deltas = self._RISE[tokens[is_structural]]
        return (
            offsets[is_structural],
            tokens[is_structural],
            np.cumsum(deltas) + (deltas < 0),
        )

    def _shape(self, tokens: np.ndarray, levels: np.ndarray) -> dict:
        """Summarize a block's two shallowest nesting levels, which may be the file's outermost."""
        min_level = int(levels.min()) if len(levels) else None
        is_shallow = levels <= (min_level or 0) + 1
        delta = int(self._RISE[tokens].sum())
        tokens = tokens[is_shallow]
        levels = levels[is_shallow]
        is_array_field = (tokens[:-1] == ord(":")) & (tokens[1:] == ord("["))
        return {
            "rise": delta,
            "lowest": min_level,
            "n_opened": int(np.sum((levels == min_level) & (self._RISE[tokens] > 0))),
            "has_list": bool(np.any(is_array_field & (levels[:-1] == min_level))),
            "opened": np.unique(levels[tokens == ord("[")]).tolist(),
            "closed": np.unique(levels[tokens == ord("]")]).tolist(),
        }

    def _members(self, data: bytes, quotes: np.ndarray, colons: np.ndarray) -> dict:
        """Find the known fields and the first array field among the keys at these colon offsets."""
        fields, first_array = set(), None
        for colon, n_quotes in zip(
            colons.tolist(), np.searchsorted(quotes, colons).tolist()
        ):
            start, end = quotes[n_quotes - 2 : n_quotes] if n_quotes > 1 else (0, 0)
            name = data[start + 1 : end].decode(errors="replace")
            fields |= {name} & self._fields
            value = self._NEXT_CHARACTER.match(data, colon + 1)
            if not first_array and value[1] == b"[":
                next_char = self._NEXT_CHARACTER.match(data, value.end())[1].decode(
                    "latin-1"
                )
                first_array = name, next_char or self.separator
        return {"fields": sorted(fields), "first_list": first_array}


def _get_single_byte_encoding(encoding: str) -> str | None:
    """Return ``encoding`` if it is a single-byte extension of ASCII, otherwise ``None``."""
    try:
        characters = bytes(range(256)).decode(encoding, "replace")
    except (LookupError, UnicodeError):
        return None
    extends_ascii = characters[:128] == bytes(range(128)).decode()
    has_non_ascii = bool(characters[128:].strip("\ufffd"))
    return (
        encoding if len(characters) == 256 and extends_ascii and has_non_ascii else None
    )


def _delimiters_to_bounds(offsets: np.ndarray) -> np.ndarray:
    """Convert the offsets of single-character delimiters to fragment end and start offsets."""
    return np.column_stack([offsets, offsets + 1]).ravel()
