"""Encode and decode text with a SentencePiece BPE vocabulary.

Encoding is exact: the ids are those that merging the best pair again and again
gives. Instead of merging, each word is walked from left to right: take the
longest piece found there by an Aho-Corasick automaton, check that it may stand
after the piece before, else try its next shorter prefix, and step back where none
fits. A bit field marks positions from which no way leads on, so none is tried
twice. Two adjacent pieces are compatible if merging their joined text gives just
these two.

Words are independent, as no piece has a space mark after another character, so
each worker remembers the ids of the words it met lately.
"""

from __future__ import annotations

import os
from math import inf

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.corpus import Memo, batches, merged, table, whole_texts

MARK = "▁"
SCHEMA = "doc_id long, ids array<int>, decoded string"


class PieceCodec:
    """Encoder and decoder of one model file's content (BPE with byte fallback, identity normaliser)."""

    def __init__(self, model: bytes) -> None:
        import sentencepiece

        vocab = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [vocab.id_to_piece(i) for i in range(vocab.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (vocab.is_byte(i) or vocab.is_control(i) or vocab.is_unknown(i))]
        self.ids = {self.pieces[i]: i for i in plain}
        self.score = {self.pieces[i]: vocab.get_score(i) for i in plain}
        self.bytes = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if vocab.is_byte(i)}
        self.surface = [b"" if vocab.is_control(i) else p.replace(MARK, " ").encode() for i, p in enumerate(self.pieces)]
        for b, i in self.bytes.items():
            self.surface[i] = bytes([b])
        self.end, self.unknown_id = np.int32(vocab.eos_id()).tobytes(), vocab.unk_id()
        self.finder = ahocorasick.Automaton()
        for piece in self.ids:
            self.finder.add_word(piece, piece)
        self.finder.make_automaton()
        self.edges = Memo(self._edges)
        self.fits = Memo(self._fits)
        self.shorter = Memo(self._shorter)
        self.words = Memo(self._word)

    def merge(self, text: str) -> list[str]:
        """Merge the best-scored adjacent pair, the leftmost among equals, until none is a piece."""
        return merged(list(text), lambda a, b: (-self.score[a + b], a + b) if a + b in self.score else None)

    def _edges(self, piece: str) -> tuple[list, list] | None:
        """What stood at the piece's left and right edge while it was merged, each with the
        rank of the merge that took it in; None if merging the text doesn't give the piece."""
        parts, left, right = list(piece), [], []
        while len(parts) > 1:
            found = [(-self.score[p], i) for i in range(len(parts) - 1) if (p := parts[i] + parts[i + 1]) in self.score]
            if not found:
                return None
            rank, i = min(found)
            if i == 0:
                left.append((parts[0], rank))
            if i == len(parts) - 2:
                right.append((parts[-1], rank))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*left, (piece, inf)], [*right, (piece, inf)]

    def _fits(self, pair: tuple[str, str]) -> bool:
        """Whether merging the joined text keeps the two pieces apart.

        Replays both merges at the common edge: they stay apart unless some part of
        the left piece would merge with some part of the right one before either is
        taken into its own piece (among equal ranks the leftmost merge is first).
        """
        score, left, right = self.score, self.edges[pair[0]], self.edges[pair[1]]
        if not left or not right:
            return False
        for a, taken_a in left[1]:
            for b, taken_b in right[0]:
                if a + b in score and -score[a + b] < taken_a and -score[a + b] <= taken_b:
                    return False
        return True

    def _longest(self, word: str, at: int) -> str:
        """The longest piece at a position; a character outside the vocabulary stands for itself."""
        for end, piece in self.finder.iter_long(word, at):
            return piece if end + 1 - len(piece) == at else word[at]
        return word[at]

    def split(self, word: str) -> list[str]:
        """The pieces of one word, by backtracking."""
        fits, shorter, size = self.fits, self.shorter, len(word)
        longest = {end + 1 - len(piece): piece for end, piece in self.finder.iter_long(word)}
        out: list[str] = []
        failed = at = 0
        piece = longest.get(0) or word[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (fits[out[-1], piece] if out else self.edges[piece]):
                out.append(piece)
                if end == size:
                    return out
                at = end
                piece = longest.get(at) or self._longest(word, at)
                continue
            piece = shorter[piece]
            while not piece:
                failed |= 1 << at
                piece = out.pop()
                at -= len(piece)
                piece = shorter[piece]

    def _shorter(self, piece: str) -> str:
        """The longest piece that is a proper prefix of this one, or an empty text."""
        return next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self.ids), "")

    def _word(self, word: str) -> tuple[bytes, str]:
        """For a word without its first space mark: its ids, four bytes each, and the text decoded from them."""
        marked = MARK + word
        ids: list[int] = []
        # Runs of space marks have pieces of equal score, where order decides: merge those.
        for piece in self.merge(marked) if marked.startswith(MARK * 2) else self.split(marked):
            ids += (self.ids[piece],) if piece in self.ids else [self.bytes.get(b, self.unknown_id) for b in piece.encode("utf-8", "replace")]
        text = self.decode(ids)
        return np.array(ids, np.int32).tobytes(), word if text == word else text

    def _words(self, text: str) -> list[str]:
        """Words as the encoder sees them after putting a space before the text, each without its first space mark."""
        if not text:
            return []
        if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        out, word = [], ""
        for part in text.replace(" ", MARK).split(MARK):
            word += part
            if part:
                out.append(word)
                word = ""
            else:
                word += MARK
        return [*out, word[:-1]] if word else out

    def encode(self, text: str) -> list[int]:
        """Ids of the whole text, with the end id."""
        return self.encode_and_decode(text)[0].tolist()

    def decode(self, ids: list[int]) -> str:
        """The text of ids, without the encoder's own first space; bytes that form no character become U+FFFD."""
        return b"".join([self.surface[i] for i in ids]).decode("utf-8", "replace").removeprefix(" ")

    def encode_and_decode(self, text: str) -> tuple[np.ndarray, str]:
        """Ids of the whole text, with the end id, and the text decoded from them."""
        ids, words = zip(*map(self.words.__getitem__, self._words(text)), strict=True) if text else ((), ())
        return np.frombuffer(b"".join([*ids, self.end]), np.int32), " ".join(words)


_CODECS: dict[int, PieceCodec] = {}


def codec(model: bytes) -> PieceCodec:
    """The worker's codec for a model, built once."""
    if hash(model) not in _CODECS:
        _CODECS[hash(model)] = PieceCodec(model)
    return _CODECS[hash(model)]


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode the ids again: doc_id, ids and decoded, one row for each document.

    ``ids`` ends with the end id; ``decoded`` is the text decoded from them. A NULL
    text is an empty one and has the end id only; repeated rows stay, a NULL doc_id too.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def columns(doc_id: list, text: list) -> dict:
        run = codec(model.value).encode_and_decode
        ids, decoded = zip(*map(run, text), strict=True) if text else ((), ())
        return {"doc_id": doc_id, "ids": ids, "decoded": decoded}

    return whole_texts(docs).mapInArrow(batches(columns, SCHEMA), SCHEMA)


def digests(encoded: DataFrame) -> DataFrame:
    """For each row of :func:`encode_documents` the number of ids, a hash of the ids and one of the decoded text.

    ``n_tokens`` counts the end id too; ``ids_sha256`` hashes the decimal ids joined by one space.
    """
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def default_model() -> str:
    """The model file piece_bpe_32k in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the table ``documents``, encoded and decoded with the vocabulary piece_bpe_32k of TOKENIZER_DIR."""
    return digests(encode_documents(table(spark, folder, "documents"), default_model()))
