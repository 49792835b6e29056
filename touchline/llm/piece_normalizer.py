"""SentencePiece normalisation that tracks the source offset of every normalised byte."""

import re

import numpy as np

from touchline.llm.piece_model import SPACE_MARK, PieceModel

_SPACE = ord(" ")


class CharacterMap:
    """A model's precompiled normalisation rules: a double-array trie of byte strings and their replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        self._replacements = compiled[4 + trie_size :]
        self._labels = units & 0x800000FF
        self._values = units & 0x7FFFFFFF
        self._ends_rule = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (
            (units >> 10) << ((units & 0x200) >> 6)
        )

    def longest_rules(self, data: np.ndarray) -> dict[int, tuple[int, bytes]]:
        """Map each matching offset to the match length and replacement of its longest rule.

        Trie traversal is vectorised across all start offsets and advances one byte per iteration.
        """
        rules = {}
        starts, length = np.arange(len(data)), 0
        children = np.full(len(data), self._children[0])
        while len(starts):
            next_bytes = data.take(starts + length, mode="clip")
            nodes = children ^ next_bytes
            is_match = (self._labels[nodes] == next_bytes) & (
                starts + length < len(data)
            )
            starts = starts[is_match]
            nodes = nodes[is_match]
            length = length + 1
            children = self._children[nodes]
            is_terminal = self._ends_rule[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(),
                self._values[children[is_terminal]].tolist(),
            ):
                rules[start] = (
                    length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return rules


class AligningNormalizer:
    """Normalises valid UTF-8 using a model's rules and aligns the output to source offsets."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._map = CharacterMap(model.character_map) if model.character_map else None
        self._space = SPACE_MARK.encode() if model.escapes_spaces else b" "
        symbol_pattern = b"|".join(
            map(re.escape, sorted(model.user_symbols, key=len, reverse=True))
        )
        self._symbols = (
            re.compile(b"(?=(" + symbol_pattern + b"))") if symbol_pattern else None
        )

    def normalize(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalised text and the source offset of each byte, plus a final end offset."""
        model, rules = self._model, self._rules(source)
        begin = 0
        while (
            model.removes_extra_spaces
            and (rule := rules.get(begin, (1, source[begin : begin + 1])))[1] == b" "
        ):
            begin += rule[0]
        if begin == len(source):
            return b"", np.array([begin], np.int32)

        text, offsets = _apply_rules(source, rules, begin)
        data = np.frombuffer(text, np.uint8)
        if model.removes_extra_spaces:
            keep_mask = (data != _SPACE) | (np.append(_SPACE, data)[:-1] != _SPACE)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        offsets = np.append(
            np.repeat(offsets, np.where(data == _SPACE, len(self._space), 1)),
            np.int32(len(source)),
        )
        text = data.tobytes().replace(b" ", self._space)
        if model.adds_space and not model.space_as_suffix:
            text = self._space + text
            offsets = np.append(np.full(len(self._space), begin, np.int32), offsets)
        end = len(text)
        while model.removes_extra_spaces and text.endswith(self._space, 0, end):
            end -= len(self._space)
        text, offsets = text[:end], offsets[: end + 1]
        if model.adds_space and model.space_as_suffix:
            text = text + self._space
            offsets = np.append(offsets, np.repeat(offsets[-1], len(self._space)))
        return text, offsets

    def _rules(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        """Return the matching rules by offset. User-defined symbols take precedence and are left unchanged."""
        rules = (
            self._map.longest_rules(np.frombuffer(source, np.uint8))
            if self._map
            else {}
        )
        if self._symbols:
            rules |= {
                match.start(): (len(match[1]), match[1])
                for match in self._symbols.finditer(source)
            }
        return rules


def _apply_rules(
    source: bytes, rules: dict[int, tuple[int, bytes]], begin: int
) -> tuple[bytes, np.ndarray]:
    """Apply ``rules`` left to right, mapping each output byte to the start of its source character or rule match."""
    is_character_start = np.frombuffer(source, np.uint8) & 0xC0 != 0x80
    character_starts = np.maximum.accumulate(
        np.arange(len(source), dtype=np.int32) * is_character_start
    )
    parts, offsets, cursor = [], [], begin
    for start, (length, replacement) in sorted(rules.items()):
        if start >= cursor:
            parts += [source[cursor:start], replacement]
            offsets += [
                character_starts[cursor:start],
                np.full(len(replacement), start, np.int32),
            ]
            cursor = start + length
    return b"".join([*parts, source[cursor:]]), np.concatenate(
        [*offsets, character_starts[cursor:]]
    )
