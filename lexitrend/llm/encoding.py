"""Token ids from public tokenizer files, safe for texts of any length.

``TextEncoder`` opens the files that Spark ships to each task with ``addFile``, or any
local path. Three kinds are read: ``tokenizers`` JSON files, ``sentencepiece`` models, and,
faster with the same ids, JSON files that hold a plain byte-level BPE, which are run by
``tiktoken`` with the vocabulary of the file. Byte-level texts longer than ``PIECE_CHARS``
are split where white space follows a word: no token crosses such a place.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import SparkSession

PIECE_CHARS = 1 << 16
BATCH_BYTES = 1 << 20
# The word pattern that byte-level BPE files with "use_regex" imply.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAK = re.compile(r"(?<=\S)\s")


def ship(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to every task; returns the name to open it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def safe_pieces(text: str, limit: int = PIECE_CHARS) -> list[str]:
    """Cut a long text before white space that follows other characters."""
    pieces, start = [], 0
    while len(text) - start > limit:
        cut = _BREAK.search(text, start + limit)
        if cut is None:
            break
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def _byte_alphabet() -> dict[str, int]:
    """The printable stand-ins that byte-level BPE files write for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _plain_byte_bpe(spec: dict) -> bool:
    model, words = spec["model"], spec.get("pre_tokenizer") or {}
    joined = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))]
              for m in model.get("merges", [])]
    return (model.get("type") == "BPE" and words.get("type") == "ByteLevel"
            and words.get("use_regex", True) and not words.get("add_prefix_space")
            and not any(spec.get(k) for k in ("normalizer", "truncation", "padding"))
            and not any(model.get(k) for k in ("dropout", "unk_token", "ignore_merges",
                                               "continuing_subword_prefix", "end_of_word_suffix"))
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"]
                        for t in spec.get("added_tokens", []))
            and joined == sorted(joined))


class TextEncoder:
    """Ids as the file's own library gives them, without begin, end or padding tokens."""

    def __init__(self, name: str):
        path = name if os.path.exists(name) else SparkFiles.get(name)
        self.splits = False
        if path.endswith(".model"):
            import sentencepiece
            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._encode = lambda texts: model.encode(texts, num_threads=1)
            return
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if _plain_byte_bpe(spec):
            import tiktoken
            alphabet = _byte_alphabet()
            special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
            ranks = {bytes(alphabet[c] for c in word): i
                     for word, i in spec["model"]["vocab"].items() if word not in special}
            core = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks,
                                     special_tokens=special)
            self.splits = not any(re.search(r"\s", t) for t in special)
            self._encode = lambda texts: [core.encode_to_numpy(t, allowed_special="all")
                                          for t in texts]
        else:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            import tokenizers
            model = tokenizers.Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._encode = lambda texts: [e.ids for e in model.encode_batch_fast(
                texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        pieces = [safe_pieces(t) if self.splits else [t] for t in texts]
        ids = iter(self._encode([p for own in pieces for p in own]))
        return [np.concatenate([np.asarray(next(ids), dtype=np.uint32) for _ in own])
                for own in pieces]


def by_bytes(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """Cut a column into runs of about ``limit`` bytes: (first row, texts, bytes); null is ''."""
    sizes = np.asarray(texts.cast(pa.large_binary()).fill_null(b"").to_pandas().str.len(), dtype=np.int64)
    start, ends = 0, np.cumsum(sizes)
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, [t or "" for t in texts.slice(start, end - start).to_pylist()], sizes[start:end]
        start = end
