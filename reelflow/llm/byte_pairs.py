"""Byte-pair token ids of text from a public rank file."""

from __future__ import annotations

import base64
import os
import re
from functools import cache

#: How the vocabulary's texts are split before merging; it comes with the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
#: The encoder fails on a million white-space characters in a row; longer runs than this are encoded in parts.
LONGEST_SPACE = 100_000


def rank_file(path: str | None = None) -> str:
    """``path``, or the default rank file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


@cache
def encoder(path: str):
    """The encoding that a rank file describes, loaded once per process."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_ids(path: str, text: str | None) -> list[int]:
    """Token ids of the whole ``text``, which they spell exactly; null has none."""
    encode, text = encoder(path).encode_ordinary, text or ""
    if len(text) <= LONGEST_SPACE:
        return encode(text)
    cuts = [at for run in re.finditer(r"\s+", text) for at in range(run.start() + LONGEST_SPACE, run.end(), LONGEST_SPACE)]
    return [token for a, b in zip([0, *cuts], [*cuts, len(text)]) for token in encode(text[a:b])]
