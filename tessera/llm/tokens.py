"""Tokenizers from vocabulary files, and the bytes that each of their tokens stands for."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import cache

import numpy as np

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longer runs of white space overflow the fast encoder's stack.
LONGEST_BLANK = 50_000

BLANKS = re.compile(r"\s+")


def default_folder() -> str:
    """The folder of vocabulary files that TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


def has_long_blank(text: str) -> bool:
    """Whether a run of white space is too long for the fast encoder."""
    return len(text) > LONGEST_BLANK and max(map(len, BLANKS.findall(text)), default=0) > LONGEST_BLANK


@dataclass
class Vocabulary:
    """A tokenizer's encoder, and for each id its bytes, their number and whether they start with a space."""

    encode: callable
    tokens: list[bytes]

    def __post_init__(self):
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.spaced = np.array([t.startswith(b" ") for t in self.tokens])


@cache
def byte_level(folder: str, name: str = "byte_bpe_50k", special: bool = False) -> Vocabulary:
    """The byte-level vocabulary. Names of special tokens in a text are plain text, or with `special` those tokens."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
    fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    slow = Tokenizer.from_file(os.path.join(folder, f"{name}.json"))
    slow.encode_special_tokens = not special
    names = [token.content for token in slow.get_added_tokens_decoder().values()] if special else []

    def encode(text: str) -> list[int]:
        if has_long_blank(text) or any(name in text for name in names):
            return slow.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return Vocabulary(encode, sorted(ranks, key=ranks.get))


@cache
def pieces(folder: str, name: str = "piece_bpe_32k") -> Vocabulary:
    """The vocabulary of pieces, which puts a space before each text."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder, f"{name}.model"))
    tokens = [bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
              for i in range(len(model))]
    return Vocabulary(lambda text: model.encode(text, num_threads=1), tokens)
