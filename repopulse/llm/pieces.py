"""SentencePiece encoding by a depth-first walk over the distinct words.

A byte-pair model has one segmentation for every prefix of a word, and a piece can
follow another exactly if the model leaves the two apart when it sees only them.
So the forward table of a word, the last piece of each of its prefixes, can be
filled from left to right, as in a Viterbi search with one surviving path per
position.  Words that begin alike share the beginning of that table: the distinct
words of a batch are sorted, which walks their trie depth-first, and each word
keeps the part that it has in common with the word before.

Words are marked as the model marks them, with a leading ``▁`` for each space.
Characters that the vocabulary lacks become their UTF-8 bytes, so decoding gives
back the exact text.  The one exception is ``▁`` itself, which the model reads as a space.

Odd input: a null text is an empty one and has no pieces; other columns, repeated
rows and null ids pass through.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.llm.packed_terms import slices

SLICE_BYTES = 4 << 20  # text encoded at once
MARK = "▁"
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")


def encode_documents(
    docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """``doc_id`` and the ``pieces`` of every document, as ids of the model.

    With ``decoded``, also the ``text`` that they stand for, from the same worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(model_file)
        try:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    coded = coder.encode(part.column("text").to_pylist())
                    ends = np.cumsum([0, *map(len, coded)]) // 4
                    ids = np.frombuffer(b"".join(coded), np.int32)
                    columns = [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))]
                    if decoded:
                        columns.append(pa.array([coder.decode(ids[a:b]) for a, b in zip(ends, ends[1:])], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "pieces", "text"][: len(columns)])
        finally:
            coder.forget_words()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return rows.mapInArrow(encode, "doc_id bigint, pieces array<int>" + ", text string" * decoded)


def decode_documents(coded: DataFrame, model_file: str) -> DataFrame:
    """``coded`` with the ``text`` that its ``pieces`` stand for."""

    @F.pandas_udf("string")
    def decode(pieces):
        return pieces.map(_coder(model_file).decode)

    return coded.withColumn("text", decode("pieces"))


class PieceCoder:
    # Two generations of words, and the pairs, take about 50 megabytes each.
    CACHE_BYTES = 50 << 20
    WORD_BYTES = 200  # what Python needs for a word's entry besides its characters and pieces
    MOST_PAIRS = 200_000

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.bytes_of = [model.id_to_piece(i).encode("utf-8") for i in ids]
        self.byte_ids = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        for value, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([value])
        self.ids = {
            model.id_to_piece(i): i for i in ids
            if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        self.names = {piece: piece for piece in self.ids}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.forget_words()
        self.apart: dict[tuple[str, str], bool] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The piece ids of each text, as 32-bit integers."""
        # Found again for each text, as the words of all texts take ten times the texts' memory.
        marked = lambda text: MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else []
        if self.size > self.CACHE_BYTES:
            # Words still in use come back from the older ones; the others go the next time.
            self.words, self.older_words, self.size = {}, self.words, 0
        new = set(chain.from_iterable(map(marked, texts))) - self.words.keys()
        known = new & self.older_words.keys()
        self.words.update((word, self.older_words[word]) for word in known)
        self._walk(sorted(new - known))
        self.size += sum(self.WORD_BYTES + len(word) + len(self.words[word]) for word in new)
        return [b"".join(map(self.words.__getitem__, marked(text))) for text in texts]

    def forget_words(self) -> None:
        """Free what the words take, as Spark keeps a worker, with all its memory, for later tasks."""
        self.words, self.older_words, self.size = {}, {}, 0

    def decode(self, pieces) -> str:
        data = b"".join(map(self.bytes_of.__getitem__, pieces.tolist()))
        return data.decode("utf-8").replace(MARK, " ")[1:]

    def _walk(self, words: list[str]) -> None:
        """Encode sorted words, each from where it leaves its predecessor."""
        ids, apart, longest = self.ids, self.apart, self.longest
        before, last = "", [""]  # last[i]: the last piece of the first i characters
        for word in words:
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest), end - 1):
                    piece = word[start:end]
                    if piece in ids:
                        pair = last[start], piece
                        if apart[pair] if pair in apart else self._stay_apart(pair):
                            break
                else:
                    piece = word[end - 1]
                last.append(piece)
            self.words[word] = self._trace(last)
            before = word

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the model leaves two pieces apart when it sees only them."""
        if len(self.apart) > self.MOST_PAIRS:
            self.apart.clear()
        pair = tuple(self.names.get(piece, piece) for piece in pair)  # the vocabulary's own strings, not copies
        self.apart[pair] = self.merged("".join(pair)) == [piece for piece in pair if piece]
        return self.apart[pair]

    def merged(self, text: str) -> list[str]:
        """The text's pieces by definition: join the best-scored neighbours, again and again."""
        pieces = list(text)
        while True:
            pairs = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(pieces, pieces[1:])) if a + b in self.scores]
            if not pairs:
                return pieces
            i = min(pairs)[1]
            pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]

    def _trace(self, last: list[str]) -> bytes:
        found: list[int] = []
        end = len(last) - 1
        while end:
            piece = last[end]
            if piece in self.ids:
                found.append(self.ids[piece])
            else:
                found += [self.byte_ids[value] for value in reversed(piece.encode("utf-8"))]
            end -= len(piece)
        return array("i", found[::-1]).tobytes()


_CODERS: dict[str, PieceCoder] = {}


def _coder(model_file: str) -> PieceCoder:
    """The worker process's coder, kept from task to task."""
    if model_file not in _CODERS:
        _CODERS[model_file] = PieceCoder(model_file)
    return _CODERS[model_file]
