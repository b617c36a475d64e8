"""Byte-level BPE vocabularies, loaded once on the driver and sent to tasks as a few arrays."""

import base64
import json
import os
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from thermotel.llm.texts import Texts
from thermotel.llm.tokens.merges import Merges
from thermotel.llm.tokens.pretokens import build_character_classes


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer.

    ``strings`` maps each token id to its bytes. ``whole`` lists the pre-tokens that encode to a single token, and
    ``whole_ids`` holds their ids in the same order.
    """

    strings: pa.Array
    merges: Merges
    whole: pa.Array
    whole_ids: np.ndarray
    specials: tuple[bytes, ...]
    classes: np.ndarray


def load_vocabulary(filename: str, directory: str | None = None) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a ``tokenizers`` JSON file from ``directory`` (default: ``$TOKENIZER_DIR``).

    Encoding matches the format's own library: a JSON file's added tokens are recognised inside texts, while a
    rank file has no special tokens.
    """
    return _load(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


@cache
def _load(path: Path) -> Vocabulary:
    return (
        _load_tiktoken(path)
        if path.suffix == ".tiktoken"
        else _load_tokenizer_json(path)
    )


def _load_tiktoken(path: Path) -> Vocabulary:
    lines = (line.split() for line in path.read_bytes().splitlines() if line)
    token_to_id = {_decode_base64(token): int(rank) for token, rank in lines}
    ranks = {
        (token_to_id[token[:split]], token_to_id[token[split:]]): rank
        for token, rank in token_to_id.items()
        for split in range(1, len(token))
        if token[:split] in token_to_id and token[split:] in token_to_id
    }
    merges = Merges.of(
        _get_byte_token_ids(token_to_id),
        ranks,
        list(range(max(token_to_id.values()) + 1)),
    )
    # In the tiktoken format, a pre-token found in the vocabulary maps directly to its id without merging.
    return _build_vocabulary(token_to_id, merges, whole=token_to_id, specials={})


def _decode_base64(token: bytes) -> bytes:
    return base64.b64decode(token) if token.strip(b"=") else b""


def _load_tokenizer_json(path: Path) -> Vocabulary:
    config = json.loads(path.read_text(encoding="utf-8"))
    _validate_byte_level_bpe(config, path)
    model = config["model"]
    unicode_to_byte = _build_unicode_to_byte_map()
    specials = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    vocab = {
        token: token_id
        for token, token_id in model["vocab"].items()
        if token_id not in specials.values()
    }
    token_to_id = {
        token.translate(unicode_to_byte).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    pairs = [
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    ]
    ranks = {
        (vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)
    }
    merges = Merges.of(
        _get_byte_token_ids(token_to_id),
        ranks,
        [vocab[left + right] for left, right in pairs],
    )
    return _build_vocabulary(
        token_to_id,
        merges,
        (
            token_to_id
            if model.get("ignore_merges")
            else find_whole_tokens(token_to_id, merges)
        ),
        specials,
    )


def find_whole_tokens(
    token_to_id: dict[bytes, int], merges: Merges
) -> dict[bytes, int]:
    """Return the vocabulary entries whose bytes merge into a single token.

    Vocabulary membership is not enough: an earlier merge can consume part of a pair needed to build the entry.
    """
    _, offsets = merges.apply(Texts.of(pa.array(list(token_to_id), pa.binary())))
    return {
        token: token_id
        for (token, token_id), count in zip(token_to_id.items(), np.diff(offsets))
        if count == 1
    }


def _build_vocabulary(
    token_to_id: dict[bytes, int],
    merges: Merges,
    whole: dict[bytes, int],
    specials: dict[bytes, int],
) -> Vocabulary:
    id_to_token = {
        token_id: token for token, token_id in (token_to_id | specials).items()
    }
    whole = whole | specials
    return Vocabulary(
        strings=pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        ),
        merges=merges,
        whole=pa.array(list(whole), pa.large_binary()),
        whole_ids=np.array(list(whole.values()), np.int32),
        specials=tuple(specials),
        classes=build_character_classes(),
    )


def _get_byte_token_ids(token_to_id: dict[bytes, int]) -> list[int]:
    return [token_to_id[bytes([byte])] for byte in range(256)]


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map the code points from 256 up to the unprintable bytes (and space) they represent in tokenizer JSON files.

    Other bytes represent themselves and need no mapping.
    """
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return {256 + i: byte for i, byte in enumerate(unprintable)}


def _validate_byte_level_bpe(config: dict, path: Path) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported = (
        config.get("normalizer"),
        model.get("type") != "BPE",
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or pre_tokenizer.get("use_regex") is False,
        any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        any(
            token.get(option)
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    )
    if any(unsupported):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
