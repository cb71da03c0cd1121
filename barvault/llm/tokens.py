"""Token ids of a public byte-level BPE vocabulary, and places where a text can be cut without changing them."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import cache, partial

import tiktoken

RANKS = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The vocabulary's control string and its id.
CONTROLS = {"<|endoftext|>": 50256}


def vocabulary_folder() -> str:
    """The folder of public vocabularies that the environment variable TOKENIZER_DIR names."""
    return os.environ["TOKENIZER_DIR"]


@cache
def encoder(folder: str, controls: bool = False) -> Callable[[str], list[int]]:
    """A function from text to token ids, loaded once per Python process from the rank file in ``folder``.

    The control string inside a text is encoded as ordinary text, or with ``controls`` as its own id.
    """
    with open(os.path.join(folder, RANKS), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = CONTROLS if controls else {}
    encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return partial(encoding.encode, allowed_special="all") if controls else encoding.encode_ordinary


def parts_at(text: str, at: int) -> bool:
    """Whether ``text`` can be cut before position ``at`` and both parts keep their token ids.

    True before a single space between two other characters: the space always
    starts a token of its own or of what follows.
    """
    return 0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace() and not text[at + 1].isspace()


def segments(text: str, chars: int) -> list[str]:
    """``text`` cut into segments of at least ``chars`` characters (the last may be shorter) that keep its token ids."""
    found, start = [], 0
    while start < len(text):
        at = text.find(" ", start + chars)
        while at >= 0 and not parts_at(text, at):
            at = text.find(" ", at + 1)
        end = at if at >= 0 else len(text)
        found.append(text[start:end])
        start = end
    return found
