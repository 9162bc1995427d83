"""A byte-level BPE tokenizer that is loaded once and serialized to tasks, so executors don't need the file."""

import json
import os
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from almanark.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_FILE = "byte_bpe_50k.json"

# The byte-level pre-tokenizer's split pattern. Tokens never cross pre-token boundaries.
_PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class ByteTokenizer:
    """Produces the same token IDs as ``tokenizers`` with ``add_special_tokens=False``, several times faster.

    The vocabulary is passed to ``tiktoken`` as merge ranks. This is only valid for plain byte-level BPE whose
    IDs follow merge order, so any other tokenizer file is rejected.
    """

    def __init__(self, path: str | None = None) -> None:
        """Load a tokenizer file, defaulting to ``DEFAULT_FILE`` in the ``TOKENIZER_DIR`` directory."""
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        self._definition = file.read_text(encoding="utf-8")
        definition = json.loads(self._definition)
        if not _is_plain_byte_bpe(definition):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        char_to_byte = _byte_alphabet()
        vocabulary = definition["model"]["vocab"].items()
        ranks = {
            bytes(map(char_to_byte.get, token)): rank
            for token, rank in vocabulary
            if token not in added_tokens
        }
        self._ranked = tiktoken.Encoding(
            file.name,
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )

    def encode(self, text: str) -> list[int]:
        """Encode the full text as token IDs. Special tokens that appear in the text map to their own IDs."""
        try:
            return self._ranked.encode(text, allowed_special="all")
        except ValueError:
            # tiktoken's regex engine fails on runs of about a million whitespace characters.
            return (
                Tokenizer.from_str(self._definition)
                .encode(text, add_special_tokens=False)
                .ids
            )


def _is_plain_byte_bpe(definition: dict) -> bool:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported = [definition["normalizer"], pre_tokenizer.get("add_prefix_space")]
    unsupported += map(
        model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    unsupported += (
        token[flag]
        for token in definition["added_tokens"]
        for flag in ("single_word", "lstrip", "rstrip")
    )
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported) and merged_ids == sorted(merged_ids)


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + offset): byte for offset, byte in enumerate(remapped)
    }
