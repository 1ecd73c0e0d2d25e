"""Token ids of texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import tiktoken

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's training split texts into pieces; no token crosses them.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The white space of PIECES. From LONG_RUN characters on, runs of it are cut out
# beforehand: matching PIECES would need a stack as deep as the run is long.
WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
LONG_RUN = 100_000


def default_tokenizer() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """Encodes whole texts; the strings of special tokens in a text are ordinary text.

    ``path`` is a file of ranks: on each line a token's bytes in base64 and its id.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.ranks = ranks
        self.encoding = tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)

    @cached_property
    def runs(self) -> tiktoken.Encoding:
        """Encodes a run of white space as one piece."""
        return tiktoken.Encoding("runs", pat_str=r"\s+", mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as unsigned 32-bit integers."""
        parts, done = [], 0
        for run in WHITE_SPACE.finditer(text) if len(text) >= LONG_RUN else ():
            if run.end() - run.start() >= LONG_RUN:
                # A run's last character belongs to the piece of the word after it.
                end = run.end() - (run.end() < len(text))
                parts += [self.encoding.encode_to_numpy(text[done : run.start()]), self.runs.encode_to_numpy(text[run.start() : end])]
                done = end
        parts.append(self.encoding.encode_to_numpy(text[done:]))
        return np.concatenate(parts).astype("<u4", copy=False)
