"""Token ids of whole text columns with a byte-level BPE vocabulary file.

Words repeat, so each block of texts is cut before white space, where no token
of this vocabulary can cross, and every distinct piece is encoded once.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from corpuskit.llm.blocks import WHITE, Block, blocks

VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's one added token, which follows all others and is never split where a text holds it.
END_OF_TEXT = "<|endoftext|>"
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space beyond ASCII; a text that holds any is encoded whole.
_WIDE_SPACE = re.compile(
    b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
)
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def vocabulary_path(folder: str | None = None) -> str:
    """Path of the vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


@functools.cache
def _encoder(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, i in ranks.items():
        sizes[i] = len(token)
    special = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("corpus", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special), sizes


def _join(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, np.uint32)


def _whole(block: Block, encode) -> tuple[np.ndarray, np.ndarray]:
    data = block.data.tobytes()
    ids = [np.array(encode(data[a:b].decode()), np.uint32) for a, b in zip(block.offsets, block.offsets[1:])]
    return _join(ids), np.concatenate(([0], np.cumsum([len(x) for x in ids])))


def _pieces_once(pieces: pa.Array, encode, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of distinct pieces, and where each piece's ids begin."""
    _, places, buffer = pieces.buffers()
    places = np.frombuffer(places, np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]
    data = np.frombuffer(buffer, np.uint8)
    regular = WHITE[data[places[:-1]]] & ~WHITE[data[places[1:] - 1]]
    lengths = np.diff(places)
    joined = np.repeat(regular, lengths)
    ids = np.array(encode(data[places[0] : places[-1]][joined].tobytes().decode()), np.uint32)
    ends = np.searchsorted(np.cumsum(sizes[ids]), np.cumsum(lengths[regular])) + 1
    counts = np.zeros(len(pieces), np.int64)
    counts[regular] = np.diff(ends, prepend=0)
    odd = [np.array(encode(pieces[int(i)].as_py()), np.uint32) for i in np.flatnonzero(~regular)]
    counts[~regular] = [len(x) for x in odd]
    flat = np.empty(counts.sum(), np.uint32)
    own = np.repeat(regular, counts)
    flat[own], flat[~own] = ids, _join(odd)
    return flat, np.concatenate(([0], np.cumsum(counts)))


def _block_ids(block: Block, path: str) -> tuple[np.ndarray, np.ndarray]:
    encoding, sizes = _encoder(path)
    encode = encoding.encode_ordinary
    if not len(block.data):
        return np.zeros(0, np.uint32), np.zeros(block.rows + 1, np.int64)
    if END_OF_TEXT.encode() in block.data.tobytes():
        return _whole(block, lambda text: encoding.encode(text, allowed_special="all"))
    if _WIDE_LEAD[block.data].any() and _WIDE_SPACE.search(block.data.tobytes()):
        return _whole(block, encode)
    white = WHITE[block.data]
    cut = np.zeros(len(block.data), bool)
    cut[1:] = white[1:] & ~white[:-1]
    cut[block.offsets[block.offsets < len(cut)]] = True
    starts = np.flatnonzero(cut)
    places = np.concatenate((starts, [len(cut)])).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(block.data))
    coded = pieces.dictionary_encode()
    flat, begins = _pieces_once(coded.dictionary, encode, sizes)
    which = np.asarray(coded.indices)
    counts = np.diff(begins)[which]
    ends = np.cumsum(counts)
    ids = flat[np.repeat(begins[which] - (ends - counts), counts) + np.arange(ends[-1])]
    bounds = np.concatenate(([0], ends))[np.searchsorted(starts, block.offsets)]
    return ids, bounds


#: Bytes of text encoded together. Larger blocks are no faster and take more of a worker's memory.
_TOKEN_BLOCK = 1 << 19


def token_ids(texts: pa.Array, path: str) -> Iterator[np.ndarray]:
    """The ids of each text in turn; a null text has none."""
    for block in blocks(texts, _TOKEN_BLOCK):
        ids, bounds = _block_ids(block, path)
        for a, b in zip(bounds, bounds[1:]):
            yield ids[a:b]
