"""Count the tokens of documents under a byte-level BPE vocabulary.

Many short byte sequences (words with their leading space) lie end to end in one
array. Each step looks up the rank of every adjacent pair, finds the lowest one of
each sequence and merges all those pairs at once; a sequence is done when no pair of
it can merge, and its surviving symbols are its tokens. The few words too long for that
merge one by one, their pairs kept in a heap. Each worker remembers
the tokens of the text chunks it met lately and merges only new ones.
"""

from __future__ import annotations

import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from txrisk.llm.corpus import ChunkMemo, batches, merged, table, whole_texts

SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
#: How byte-level vocabularies cut a text before merging.
CUTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Printable bytes stand for themselves in such vocabularies, the others for the characters from 256 on.
SHOWN = {b: chr(b) for b in [*range(33, 127), *range(161, 173), *range(174, 256)]}
SHOWN |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in SHOWN)}
NONE = np.int64(1) << 62
#: Words of more bytes merge by a heap: the steps over the array grow with the longest word.
LONG_WORD = 256


class ByteVocabulary:
    """Merge rules and ids of a tokenizer file's content (JSON, byte-level BPE)."""

    def __init__(self, content: bytes, remember: int = 600_000) -> None:
        file = json.loads(content)
        ids, merges = file["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in file["model"]["merges"]]
        self.byte_ids = np.array([ids[SHOWN[b]] for b in range(256)], np.int64)
        keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([ids[a + b] for a, b in merges], np.int64)[order]
        self.rules = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        self.special = {t["content"] for t in file.get("added_tokens", [])}
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.plain = ChunkMemo(self._counts, sum, remember)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols of each word that survive all merges."""
        long = [i for i, w in enumerate(words) if len(w) > LONG_WORD]
        if long:
            counts = self._merge_together([b"" if len(w) > LONG_WORD else w for w in words])
            counts[long] = [len(merged(self.byte_ids[np.frombuffer(words[i], np.uint8)].tolist(), lambda a, b: self.rules.get((a, b)))) for i in long]
            return counts
        return self._merge_together(words)

    def _merge_together(self, words: list[bytes]) -> np.ndarray:
        """The same for short words, all at once."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(symbols))
        alive = np.ones(len(symbols), bool)
        while len(symbols) > 1:
            pairs = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            good = (self.keys[at] == pairs) & (word[:-1] == word[1:])
            # Rank and place in one number: the least is the leftmost pair of the lowest rank.
            rank = np.where(good, self.ranks[at] << 32 | np.arange(len(pairs)), NONE)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.minimum.reduceat(np.append(rank, NONE), starts)
            left = (best[best < NONE] & 0xFFFFFFFF).astype(np.int64)
            symbols[left] = self.made[at[left]]
            alive[place[left + 1]] = False
            keep = np.repeat(best < NONE, np.diff(np.append(starts, len(symbols))))
            keep[left + 1] = False
            symbols, word, place = symbols[keep], word[keep], place[keep]
        ends = np.cumsum(sizes)
        kept = np.concatenate(([0], np.cumsum(alive)))
        return kept[ends] - kept[ends - sizes]

    def _counts(self, chunks: list[str]) -> list[int]:
        """Number of tokens of each chunk of text."""
        cut = [CUTS.findall(c) for c in chunks]
        if not any(cut):
            return [0] * len(cut)
        counts = self.merge([w.encode("utf-8", "replace") for words in cut for w in words])
        return np.diff(np.concatenate(([0], np.cumsum(counts)))[np.cumsum([0, *map(len, cut)])]).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each whole text; the vocabulary's special strings count as one token each."""
        if not any(s in t for t in texts for s in self.special):
            return self.plain(texts)
        parts = [[p for p in self.cut_special.split(t) if p] for t in texts]
        plain = iter(self.plain([p for t in parts for p in t if p not in self.special]))
        return [sum(1 if p in self.special else next(plain) for p in t) for t in parts]


_VOCABULARIES: dict[int, ByteVocabulary] = {}


def vocabulary(content: bytes) -> ByteVocabulary:
    """The worker's vocabulary for a file's content, built once."""
    if hash(content) not in _VOCABULARIES:
        _VOCABULARIES[hash(content)] = ByteVocabulary(content)
    return _VOCABULARIES[hash(content)]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """UTF-8 bytes and tokens of every whole text, and whether it has more than ``limit`` tokens.

    A NULL text is an empty one with no tokens. Every row gets one row, repeated rows
    and rows without doc_id too.
    """
    with open(tokenizer_path, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    def columns(doc_id: list, text: list) -> dict:
        n = vocabulary(content.value).count(text)
        return {"doc_id": doc_id, "n_bytes": [len(t.encode("utf-8", "surrogatepass")) for t in text], "n_tokens": n, "over_limit": [x > limit for x in n]}

    return whole_texts(docs).mapInArrow(batches(columns, SCHEMA), SCHEMA)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of the table ``documents`` with the vocabulary byte_bpe_50k of TOKENIZER_DIR."""
    return count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
