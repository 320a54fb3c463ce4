"""Encode text with a SentencePiece BPE vocabulary, and decode it, one bounded window at a time."""

from __future__ import annotations

import os
import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.storage import documents
from lodestar.llm.text import row_chunks

#: Stands for a space in pieces.
SPACE = "▁"
#: Stretches and pairs of pieces that one task remembers.
REMEMBERED = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """Pieces in id order, the ids and scores of those that text can match, and the id of byte 0."""

    pieces: tuple[str, ...]
    scores: dict[str, tuple[float, int]]
    first_byte: int


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file of kind BPE with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = tuple(map(model.id_to_piece, ids))
    plain = (i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)))
    return Vocabulary(pieces, {pieces[i]: (model.get_score(i), i) for i in plain}, pieces.index("<0x00>"))


class Encoder:
    """Viterbi search for the segmentation that the vocabulary's merges lead to.

    Merging always takes the best-scored neighbours first, so a row of pieces is the
    result exactly if every two neighbours, merged on their own, stay apart. The
    search therefore extends a path only by a piece that agrees with its last one,
    and one path at most survives to each boundary.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.pieces, self.scores, self.first_byte = vocabulary.pieces, vocabulary.scores, vocabulary.first_byte
        self.longest = max(map(len, self.scores))
        #: Each beginning of a piece, with the piece's id or -1.
        self.starts = {p[:n]: -1 for p in self.scores for n in range(1, len(p))} | {p: i for p, (_, i) in self.scores.items()}
        #: Neighbours that occur within a piece. Between any others, every path has a boundary.
        self.inner = {p[i : i + 2] for p in self.scores for i in range(len(p) - 1)}
        self.agree: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}
        first = self.first_byte
        self.bytes = [p.replace(SPACE, " ").encode() for p in self.pieces]
        self.bytes[first : first + 256] = [bytes([b]) for b in range(256)]

    def _stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the characters of two pieces gives these two again."""
        if (found := self.agree.get(a << 32 | b)) is None:
            left, right = self.pieces[a], self.pieces[b]
            parts = list(left + right)
            while len(parts) > 1:
                options = [(-self.scores[m][0], i) for i in range(len(parts) - 1) if (m := parts[i] + parts[i + 1]) in self.scores]
                if not options:
                    break
                at = min(options)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            if len(self.agree) >= REMEMBERED:
                self.agree.clear()
            found = self.agree[a << 32 | b] = parts == [left, right]
        return found

    def _walk(self, text: str, last: list[int | None], begin: list[int], end: int) -> list[int]:
        """Ids of the path that leads to boundary ``end``."""
        back = []
        while end:
            piece, start = last[end], begin[end]
            if piece < 0:
                back += [self.first_byte + b for b in reversed(text[start:end].encode("utf-8", "replace"))]
            else:
                back.append(piece)
            end = start
        return back[::-1]

    def _search(self, text: str) -> bytes:
        """Ids of a stretch of text, found window by window.

        For each boundary in the window, ``last`` has the piece before it (-1: a character
        without a piece; None: no path) and ``begin`` where that piece begins. At the end
        of a window, the paths that can still go on are followed back to the last boundary
        that they all share. The ids up to there are final, and the next window starts there.
        """
        out, starts, agree, longest = array("i"), self.starts, self.agree, self.longest
        done, before, width = 0, -1, 8 * longest
        while done < len(text):
            window = text[done : done + width]
            size = len(window)
            whole = done + size == len(text)
            last, begin = [before] + [None] * size, [0] * (size + 1)
            stop = size if whole else size - longest
            for at in range(stop):
                before = last[at]
                if before is None:
                    continue
                if window[at] not in starts:
                    last[at + 1], begin[at + 1] = -1, at
                for end in range(at + 1, min(size, at + longest) + 1):
                    piece = starts.get(window[at:end])
                    if piece is None:
                        break
                    if piece >= 0 and last[end] is None:
                        fits = before < 0 or agree.get(before << 32 | piece)
                        if fits or fits is None and self._stay_apart(before, piece):
                            last[end], begin[end] = piece, at
            live = {size} if whole else {end for end in range(stop, size + 1) if last[end] is not None}
            while len(live) > 1:  # the furthest path steps back until all have met
                furthest = max(live)
                live.remove(furthest)
                live.add(begin[furthest])
            (shared,) = live
            out.extend(self._walk(window, last, begin, shared))
            done, before = done + shared, last[shared]
            width = width if shared else 2 * width
        return out.tobytes()

    def _remembered(self, text: str) -> bytes:
        ids = self.known.get(text)
        if ids is None:
            ids = self._search(text)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            if len(text) <= 4 * self.longest:
                self.known[text] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text. It is cut where no piece can lie across, and each stretch is searched once."""
        if not text:
            return np.zeros(0, np.int32)
        found = []
        for stretch in re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE)):
            ids = self.known.get(stretch)
            if ids is None:
                cuts = [0, *(i for i in range(1, len(stretch)) if stretch[i - 1 : i + 1] not in self.inner), len(stretch)]
                ids = b"".join(self._remembered(stretch[a:b]) for a, b in zip(cuts, cuts[1:]))
                if len(stretch) <= 4 * self.longest:
                    self.known[stretch] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


_ENCODERS: dict[int, Encoder] = {}


def _encoder(shared) -> Encoder:
    """One encoder per worker process, so that later tasks find what earlier ones learnt."""
    vocabulary = shared.value
    key = hash(vocabulary.pieces)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(vocabulary)
    return _ENCODERS[key]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column ``ids``, an array of int; a null text gets null and an empty one no ids.

    A text that holds U+2581 itself reads as if it held a space there, as in the model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        encoder, parts = _encoder(shared), []
        for chunk in row_chunks([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            values = [None if t is None else encoder.encode(t) for t in chunk["text"].to_pylist()]
            parts.append(pa.array(values, pa.list_(pa.int32())))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn(ids, run(text))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the column ``text`` that the array ``ids`` stands for; null stays null."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def run(arrays: pa.Array) -> pa.Array:
        encoder = _encoder(shared)
        return pa.array([encoder.decode(a.values.to_numpy()) if a.is_valid else None for a in arrays], pa.string())

    return docs.withColumn(text, run(ids))


def default_vocabulary() -> Vocabulary:
    """The 32,000-piece vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Piece ids of every document, and whether they decode to the same text."""
    vocabulary = default_vocabulary()
    docs = decode(encode(documents(spark, source_dir).select("doc_id", "text"), vocabulary), vocabulary)
    return docs.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.col("decoded").eqNullSafe(F.col("text")).alias("exact"))
