"""SentencePiece ids of texts by backtracking, and texts from ids.

Models of the merge type join the best-scored neighbours again and again.  The result is
the only sequence of tokens in which every two neighbours, joined and merged anew, fall
apart into the same two tokens.  So the encoder walks through a text, takes the longest
token that fits, tests it against the one before, tries shorter ones, and steps back where
none fits.  A bit field remembers positions from which no way led on, so none is tried
twice and long texts take linear time.
"""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from newslens.llm.common import id_and_text

SPACE = "▁"  # stands for a space inside pieces
NEVER = float("-inf")  # the score of neighbours that are no piece

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class Pieces(dict):
    """The vocabulary of a merge-type model, and the ids of each unit of text seen so far.

    Units are the parts of a text that no piece crosses: words with the spaces before them.
    Up to ``keep_units`` are remembered."""

    def __init__(self, model: bytes, keep_units: int = 400_000):
        super().__init__()
        self.rules, self.keep_units = SentencePieceProcessor(model_proto=model), keep_units
        ids = range(self.rules.get_piece_size())
        special = [self.rules.is_control(i) or self.rules.is_unknown(i) or self.rules.is_byte(i) for i in ids]
        self.pieces = self.rules.id_to_piece(list(ids))
        self.ids = {p: i for i, p in enumerate(self.pieces) if not special[i]}
        scores = self.rules.get_score(list(ids))
        self.joined = {p: scores[i] for p, i in self.ids.items()}
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if self.rules.is_byte(i)}
        self.matcher = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matcher.add_word(piece, i)
        self.matcher.make_automaton()
        # The next shorter piece that a piece begins with; none is -1.
        self.shorter = [-1] * len(self.pieces)
        for piece, i in self.ids.items():
            self.shorter[i] = next((self.ids[piece[:k]] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), -1)
        self.size = list(map(len, self.pieces))
        self.fits: dict[tuple[int, int], bool] = {}
        self.unit = self.units()
        self.text = [b"" if self.rules.is_control(i) else " ⁇ ".encode() if self.rules.is_unknown(i)
                     else bytes([int(p[1:-1], 16)]) if self.rules.is_byte(i) else p.replace(SPACE, " ").encode()
                     for i, p in enumerate(self.pieces)]

    def units(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: before spaces, around white space that no
        piece has, and between a word and the signs that never follow one inside a piece."""
        within = lambda pattern: any(re.search(pattern, p) for p in self.ids)
        if within(f"[^{SPACE}]{SPACE}"):
            return re.compile("(?s).+")
        alone = "".join(c for c in "\t\n\r" if not within(c))
        signs = "".join(re.escape(c) for c in ",.;:!?()\"'*#$&%" if not within(rf"\w{re.escape(c)}"))
        inner = f"[^{SPACE}{alone}{signs}]" + (rf"|(?<!\w)[{signs}]" if signs else "")
        return re.compile(f"(?:{SPACE}+|[^{SPACE}{alone}])(?:{inner})*" + (f"|[{alone}]" if alone else ""))

    def merged(self, text: str) -> list[str]:
        """``text`` after joining the best-scored neighbours, leftmost first, until none is a piece."""
        parts, score = list(text), self.joined.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > NEVER:
            k = scores.index(best)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del scores[k]
            if k:
                scores[k - 1] = score(parts[k - 1] + parts[k], NEVER)
            if k < len(scores):
                scores[k] = score(parts[k] + parts[k + 1], NEVER)
        return parts

    def compatible(self, left: int, right: int) -> bool:
        """Whether two neighbours stay as they are when their text is merged anew."""
        found = self.fits.get((left, right))
        if found is None:
            if len(self.fits) > 1_000_000:
                self.fits.clear()
            a, b = self.pieces[left], self.pieces[right]
            found = self.fits[left, right] = self.merged(a + b) == [a, b]
        return found

    def backtrack(self, longest: list[int], start: int, stop: int) -> list[int]:
        """Ids of the text between ``start`` and ``stop``, where every character is a piece.
        ``longest`` has the longest piece at each position."""
        size, shorter, fits, compatible = self.size, self.shorter, self.fits, self.compatible
        failed = bytearray((stop - start) // 8 + 1)
        tokens: list[int] = []
        at, token, last = start, longest[start], -1
        while at < stop:
            end = at + size[token]
            fit = end <= stop and not failed[(end - start) >> 3] >> ((end - start) & 7) & 1
            if fit and last >= 0:
                fit = fits.get((last, token))
                if fit is None:
                    fit = compatible(last, token)
            if fit:
                tokens.append(token)
                at, last = end, token
                token = longest[at] if at < stop else -1
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                failed[(at - start) >> 3] |= 1 << ((at - start) & 7)
                token = tokens.pop()
                at -= size[token]
                last = tokens[-1] if tokens else -1
        return tokens

    def __missing__(self, unit: str) -> bytes:
        longest, size = [-1] * len(unit), self.size
        for end, i in self.matcher.iter(unit):  # of one start, the longest match ends last
            longest[end + 1 - size[i]] = i
        if -1 not in longest:
            ids = self.backtrack(longest, 0, len(unit))
        else:
            ids, start = [], 0
            for at in [k for k, i in enumerate(longest) if i < 0] + [len(unit)]:
                if at > start:
                    ids += self.backtrack(longest, start, at)
                if at < len(unit):  # a character without a piece
                    ids += [self.bytes[b] for b in unit[at].encode()] if self.bytes else [self.rules.unk_id()]
                start = at + 1
        if len(self) > self.keep_units:
            self.clear()
        self[unit] = found = array("i", ids).tobytes()
        return found

    def encode(self, text: str) -> np.ndarray:
        ids = np.frombuffer(b"".join(map(self.__getitem__, self.unit.findall(self.rules.normalize(text)))), np.int32)
        if self.bytes or not len(ids):
            return ids
        unknown = ids == self.rules.unk_id()  # neighbours without a piece become one unknown
        return ids[~(unknown & np.concatenate([[False], unknown[:-1]]))]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: without the space that encoding puts first, and with U+FFFD
        for each byte that is not part of a character."""
        joined = b"".join(map(self.text.__getitem__, ids)).decode("utf-8", "each_byte")
        first = next((i for i in ids if not self.rules.is_control(i)), None)
        return joined[1:] if first is not None and self.pieces[first].startswith(SPACE) else joined


@lru_cache(maxsize=1)
def loaded(model: bytes) -> Pieces:
    """The model's pieces, kept with the units seen so far for a worker's later tasks."""
    return Pieces(model)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids) for every row of ``docs``: the text's ids under the SentencePiece model
    of ``model_file``, without begin and end.

    Null and empty texts have no ids.  Repeated rows each appear; an empty table gives an
    empty result."""
    slim, model = id_and_text(docs), docs.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [pieces.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids)))],
                                                 ["doc_id", "ids"])

    return slim.mapInArrow(run, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, ids, text): ``encoded`` rows of (doc_id, ids) with the text of their ids."""
    model = encoded.sparkSession.sparkContext.broadcast(open(model_file, "rb").read())
    rows = encoded.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = loaded(model.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                texts = pa.array([pieces.decode(ids.as_py()) for ids in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], ["doc_id", "ids", "text"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")
