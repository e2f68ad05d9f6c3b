"""SentencePiece BPE encoding in linear time, and decoding, as DataFrame operators.

Merging pieces greedily has one outcome for every prefix of a text, and so one
last token for it. The encoder walks the text once: of the pieces that an
automaton finds to end at a position, the right one is the one that forms a
valid pair with the last token of the prefix before it. Following the last
tokens backwards gives the ids. Words repeat, so their ids are remembered.
"""

from __future__ import annotations

import os
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import text as tx

SPACE = "▁"
# Words and pairs a worker remembers before it starts afresh.
REMEMBERED = 400_000
# Ids that are decoded at once; each takes about a hundred bytes of memory meanwhile.
SLICE_IDS = 1 << 18


class Pieces:
    """Pieces, merge ranks and byte ids of a BPE model with byte fallback."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        if model.normalize("ﬁ  a ") != f"{SPACE}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("only models that leave the text as it is, but for a space in front, are supported")
        ids = range(model.get_piece_size())
        self.text = [model.id_to_piece(i) for i in ids]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
        self.control = sorted(i for i in special if model.is_control(i))
        self.unknown = model.unk_id()
        self.ids = {self.text[i]: i for i in ids if i not in special}
        self.rank = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.usable = [piece for piece in self.ids if self.merged(piece) == [piece]]
        # Pieces made after a part of equal or later rank, such as long runs of spaces.
        self.unordered: set[str] = set()
        self.ends, self.starts = self._spines()
        joins = "".join(p + "\n" for p in self.text)
        # Where no piece runs on into a space or line break, words can be encoded one by one.
        self.by_word = not re.search(f"[^{SPACE}\n]{SPACE}", joins) and not any("\n" in p for p in self.ids if len(p) > 1)

    def _spines(self) -> tuple[dict, dict]:
        """The parts that end, and those that start, each piece while it is merged.

        Each part comes with the rank of the merge that takes it up; the piece itself lasts.
        """
        ends, starts = {}, {}
        for piece in sorted(self.usable, key=len):
            ends[piece], starts[piece] = [(piece, np.inf)], [(piece, np.inf)]
            if len(piece) > 1:
                left, right = self.merged(piece, down_to=2)
                rank = self.rank[piece]
                if any(len(x) > 1 and (self.rank[x] >= rank or x in self.unordered) for x in (left, right)):
                    self.unordered.add(piece)
                ends[piece] += [(x, min(r, rank)) for x, r in ends[right]]
                starts[piece] += [(x, min(r, rank)) for x, r in starts[left]]
        return ends, starts

    def fits(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay apart when their joint text is merged.

        They don't if some part that ends the left one and some part that
        starts the right one form a piece before either is taken up. Of equal
        ranks, the merge further left comes first.
        """
        if left in self.unordered or right in self.unordered:
            return self.merged(left + right) == [left, right]
        rank = self.rank
        for a, a_until in self.ends[left]:
            for b, b_until in self.starts[right]:
                joint = rank.get(a + b)
                if joint is not None and joint < a_until and joint <= b_until:
                    return False
        return True

    def merged(self, text: str, down_to: int = 1) -> list[str]:
        """Merge by definition: the best-ranked neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            if len(parts) == down_to:
                return parts
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            if not ranks or (best := min(ranks)) == np.inf:
                return parts
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]


class Encoder:
    """Encodes texts one at a time; kept by a worker between tasks, with what it remembers."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.words, self.pairs, self.automaton = pieces, {}, {}, None

    def __getstate__(self) -> dict:
        return {"pieces": self.pieces, "words": {}, "pairs": {}, "automaton": None}

    def _prepare(self) -> None:
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces.usable:
            self.automaton.add_word(piece, (len(piece), self.pieces.ids[piece]))
        self.automaton.make_automaton()

    def _word(self, word: str) -> bytes:
        """Ids of one word as little-endian 32-bit integers."""
        last: list[int | None] = [None] * (len(word) + 1)
        pairs = self.pairs
        for end, (length, token) in self.automaton.iter(word):
            if last[end + 1] is not None:
                continue
            start = end + 1 - length
            before = last[start]
            if before is not None:
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self.pieces.fits(self.pieces.text[before], self.pieces.text[token])
                if not fits:
                    continue
            last[end + 1] = token
        ids, at = [], len(word)
        while at:
            token = last[at]
            if token is None:
                at -= 1
                ids.extend(self.pieces.byte_ids[b] for b in reversed(word[at].encode()))
            else:
                ids.append(token)
                at -= len(self.pieces.text[token])
        return np.array(ids[::-1], dtype="<i4").tobytes()

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if self.automaton is None:
            self._prepare()
        if len(self.words) > REMEMBERED:
            self.words.clear()
        if len(self.pairs) > 2 * REMEMBERED:
            self.pairs.clear()
        if not self.pieces.by_word:
            return self._word(SPACE + text.replace(" ", SPACE))
        words, out = self.words, []
        # Both kinds of space mean the same; with the plain one, most words take half the memory.
        for word in re.findall(" +[^ \n]*|\n[^ \n]*", " " + text.replace(SPACE, " ")):
            ids = words.get(word)
            if ids is None:
                ids = self._word(word.replace(" ", SPACE))
                if len(word) < 40:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Return ``doc_id, ids`` for every row of ``docs (doc_id, text)``.

    The ids are those of the sentencepiece library without begin and end marks.
    A null text counts as empty and has no ids. ``model_file`` is read by the
    caller only.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(Pieces(model_file)))

    def encode(batches):
        known = encoder.value
        for batch in batches:
            for first, end in _runs(batch.column("text")):
                rows = [known.encode(t or "") for t in batch.column("text")[first:end].to_pylist()]
                ends = np.concatenate(([0], np.cumsum([len(r) // 4 for r in rows])))
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[first:end], ids], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def _runs(column: pa.Array):
    """Row ranges of about four megabytes of text."""
    return [(first, end) for first, end, _, _ in tx.text_slices(column, 4 << 20)]


def id_slices(lists: pa.ListArray, limit: int = SLICE_IDS):
    """Yield ``(first row, end row, ends of the rows' ids)`` for runs of rows of at most ``limit`` ids, or one longer row."""
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)))
    first = 0
    while first < len(lists):
        end = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        yield first, end, ends[first + 1 : end + 1] - ends[first]
        first = end


class Decoder:
    """Bytes of every id, side by side."""

    def __init__(self, pieces: Pieces) -> None:
        spelled = [piece.replace(SPACE, " ").encode() for piece in pieces.text]
        for byte, i in enumerate(pieces.byte_ids):
            spelled[i] = bytes([byte])
        for i in pieces.control:
            spelled[i] = b""
        spelled[pieces.unknown] = " ⁇ ".encode()
        self.leads = np.array([s.startswith(b" ") and pieces.text[i] != " " for i, s in enumerate(spelled)])
        self.sizes = np.array([len(s) for s in spelled], dtype=np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1]))
        self.bytes = np.frombuffer(b"".join(spelled), dtype=np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of the id runs that stop at ``ends``; a text drops the space put before its first word."""
        sizes = self.sizes[ids]
        stops = np.concatenate(([0], np.cumsum(sizes)))
        spots = np.arange(stops[-1]) + np.repeat(self.starts[ids] - stops[:-1], sizes)
        data = self.bytes[spots].tobytes()
        out, begin = [], 0
        for end in ends.tolist():
            skip = int(end > begin and self.leads[ids[begin]])
            out.append(data[stops[begin] + skip : stops[end]].decode("utf-8", "replace"))
            begin = end
        return out


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Return every column of ``encoded (doc_id, ids)`` with the ``text`` that its ids stand for.

    Null or no ids give an empty text. Bytes that form no character become U+FFFD.
    """
    decoder = encoded.sparkSession.sparkContext.broadcast(Decoder(Pieces(model_file)))

    def decode(batches):
        for batch in batches:
            lists = batch.column("ids")
            for first, end, ends in id_slices(lists):
                part = lists[first:end]
                texts = decoder.value.decode(part.flatten().to_numpy(zero_copy_only=False), ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:end], part, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def piece_digests(spark: SparkSession, sf_dir: str, model_file: str | None = None) -> DataFrame:
    """Ids of every document and the text decoded from them, as counts and digests.

    The model defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(spark.read.parquet(f"{sf_dir}/documents.parquet"), model_file)
    return decode_pieces(encoded, model_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
