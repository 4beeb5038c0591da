"""Baseline JPEG (JFIF) encoding of RGB rasters, for exporting image folders.

Full-resolution YCbCr (no chroma subsampling), a DCT per 8 x 8 block, a
quantization table built from a quality rule, and Huffman tables optimized per
image (the code-length procedure of ITU-T T.81 Annex K.2). Any baseline
decoder reads the result.
"""

from __future__ import annotations

import struct

import numpy as np


def _zigzag() -> np.ndarray:
    """Zigzag order of an 8 x 8 block: by anti-diagonal, alternating direction."""
    cells = [(r, c) for r in range(8) for c in range(8)]
    cells.sort(key=lambda rc: (rc[0] + rc[1], rc[0] if (rc[0] + rc[1]) % 2 else -rc[0]))
    return np.array([r * 8 + c for r, c in cells])


ZIGZAG = _zigzag()
_U = np.arange(8)
DCT = np.sqrt(np.where(_U == 0, 1.0 / 8, 2.0 / 8))[:, None] * np.cos((2 * _U[None, :] + 1) * _U[:, None] * np.pi / 16)


def quant_table(quality: int, chroma: bool) -> np.ndarray:
    """Step sizes that grow with spatial frequency; higher quality means finer steps."""
    quality = min(max(quality, 1), 100)
    scale = (5000 / quality if quality < 50 else 200 - 2 * quality) / 100.0
    u = np.arange(8)
    base = 10.0 + (6.0 if chroma else 4.0) * (u[:, None] + u[None, :])
    return np.clip(np.rint(base * scale), 1, 255).astype(np.int64)


def _blocks(plane: np.ndarray) -> np.ndarray:
    h, w = plane.shape
    ph, pw = -(-h // 8) * 8, -(-w // 8) * 8
    padded = np.pad(plane, ((0, ph - h), (0, pw - w)), mode="edge")
    return padded.reshape(ph // 8, 8, pw // 8, 8).transpose(0, 2, 1, 3).reshape(-1, 8, 8)


def _coefficients(plane: np.ndarray, q: np.ndarray) -> np.ndarray:
    blocks = _blocks(plane - 128.0)
    freq = np.einsum("ux,bxy,vy->buv", DCT, blocks, DCT)
    return np.rint(freq / q).astype(np.int64).reshape(-1, 64)[:, ZIGZAG]


def _category(v: np.ndarray) -> np.ndarray:
    """Bit length of |v| (0 for 0)."""
    a = np.abs(v)
    return np.where(a > 0, np.floor(np.log2(np.maximum(a, 1))).astype(np.int64) + 1, 0)


def _extra_bits(v: np.ndarray, size: np.ndarray) -> np.ndarray:
    return np.where(v >= 0, v, v + (1 << size) - 1)


def _events(coefs: np.ndarray, comp: int, n_comps: int):
    """All coded events of one component's blocks, with sort keys for interleaving.

    Returns (key, table_kind, symbol, extra_value, extra_length) arrays; table_kind is
    0 for DC and 1 for AC.
    """
    n = coefs.shape[0]
    blocks = np.arange(n)
    dc = coefs[:, 0]
    diff = np.diff(dc, prepend=0)
    dsize = _category(diff)
    base = (blocks * n_comps + comp) * 65
    keys, kinds, syms, vals, lens = [base * 17], [np.zeros(n, np.int64)], [dsize], [_extra_bits(diff, dsize)], [dsize]
    ac = coefs[:, 1:]
    b, j = np.nonzero(ac)
    v = ac[b, j]
    first = np.ones(len(b), dtype=bool)
    first[1:] = b[1:] != b[:-1]
    prev = np.where(first, -1, np.concatenate([[-1], j[:-1]]))
    run = j - prev - 1
    size = _category(v)
    n_zrl = run // 16
    if n_zrl.sum():
        owner = np.repeat(np.arange(len(b)), n_zrl)
        k = np.arange(len(owner)) - np.repeat(np.cumsum(n_zrl) - n_zrl, n_zrl)
        keys.append((base[b[owner]] + j[owner] + 1) * 17 + k)
        kinds.append(np.ones(len(owner), np.int64))
        syms.append(np.full(len(owner), 0xF0, np.int64))
        vals.append(np.zeros(len(owner), np.int64))
        lens.append(np.zeros(len(owner), np.int64))
    keys.append((base[b] + j + 1) * 17 + 16)
    kinds.append(np.ones(len(b), np.int64))
    syms.append(((run % 16) << 4) | size)
    vals.append(_extra_bits(v, size))
    lens.append(size)
    last = np.full(n, -1)
    np.maximum.at(last, b, j)
    eob = blocks[last < 62]
    keys.append((base[eob] + 64) * 17)
    kinds.append(np.ones(len(eob), np.int64))
    syms.append(np.zeros(len(eob), np.int64))
    vals.append(np.zeros(len(eob), np.int64))
    lens.append(np.zeros(len(eob), np.int64))
    return tuple(np.concatenate(x).astype(np.int64) for x in (keys, kinds, syms, vals, lens))


def _code_lengths(freq: dict[int, int]) -> tuple[list[int], list[int]]:
    """BITS (count of codes per length 1..16) and HUFFVAL, per T.81 Annex K.2."""
    f = dict(freq)
    f[256] = 1
    size = {s: 0 for s in f}
    others = {s: None for s in f}
    while True:
        live = sorted((c, -s) for s, c in f.items() if c > 0)
        if len(live) < 2:
            break
        v1, v2 = -live[0][1], -live[1][1]
        f[v1] += f[v2]
        f[v2] = 0
        size[v1] += 1
        while others[v1] is not None:
            v1 = others[v1]
            size[v1] += 1
        others[v1] = v2
        size[v2] += 1
        while others[v2] is not None:
            v2 = others[v2]
            size[v2] += 1
    bits = [0] * 33
    for s, n in size.items():
        if n:
            bits[n] += 1
    i = 32
    while i > 16:
        while bits[i] > 0:
            j = i - 2
            while bits[j] == 0:
                j -= 1
            bits[i] -= 2
            bits[i - 1] += 1
            bits[j + 1] += 2
            bits[j] -= 1
        i -= 1
    while bits[i] == 0:
        i -= 1
    bits[i] -= 1
    values = [s for s in sorted(size, key=lambda s: (size[s], s)) if s != 256 and size[s] > 0]
    return bits[1:17], values


def _canonical(bits: list[int], values: list[int]) -> dict[int, tuple[int, int]]:
    codes, code, k = {}, 0, 0
    for length in range(1, 17):
        for _ in range(bits[length - 1]):
            codes[values[k]] = (code, length)
            code += 1
            k += 1
        code <<= 1
    return codes


def _pack_bits(values: np.ndarray, lengths: np.ndarray) -> bytes:
    """Concatenate (value, length) bit fields MSB-first, pad with ones, stuff 0x00 after 0xFF."""
    keep = lengths > 0
    values, lengths = values[keep], lengths[keep]
    total = int(lengths.sum())
    owner = np.repeat(np.arange(len(lengths)), lengths)
    offset = np.arange(total) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    bits = (values[owner] >> (lengths[owner] - 1 - offset)) & 1
    pad = (-total) % 8
    bits = np.concatenate([bits, np.ones(pad, dtype=bits.dtype)]).astype(np.uint8)
    data = np.packbits(bits)
    ff = np.nonzero(data == 0xFF)[0]
    return np.insert(data, ff + 1, 0).tobytes()


def _segment(marker: int, payload: bytes) -> bytes:
    return struct.pack(">HH", marker, len(payload) + 2) + payload


def encode_jpeg(rgb: np.ndarray, quality: int = 90) -> bytes:
    """Encode an (h, w, 3) uint8 RGB array as a baseline JPEG."""
    h, w, _ = rgb.shape
    x = rgb.astype(np.float64)
    r, g, b = x[..., 0], x[..., 1], x[..., 2]
    planes = [0.299 * r + 0.587 * g + 0.114 * b,
              -0.168736 * r - 0.331264 * g + 0.5 * b + 128.0,
              0.5 * r - 0.418688 * g - 0.081312 * b + 128.0]
    qs = [quant_table(quality, False), quant_table(quality, True)]
    events = [_events(_coefficients(p, qs[0 if i == 0 else 1]), i, 3) for i, p in enumerate(planes)]
    tables, lookup = {}, {}
    for cls, comps in ((0, [0]), (1, [1, 2])):
        per_kind = []
        for kind in (0, 1):
            syms = np.concatenate([events[c][2][events[c][1] == kind] for c in comps])
            counts = np.bincount(syms, minlength=256)
            bits, vals = _code_lengths({int(sym): int(n) for sym, n in enumerate(counts) if n})
            codes = _canonical(bits, vals)
            code_of = np.zeros(256, np.int64)
            len_of = np.zeros(256, np.int64)
            for sym, (code, length) in codes.items():
                code_of[sym], len_of[sym] = code, length
            per_kind.append((bits, vals, code_of, len_of))
        tables[cls] = ((per_kind[0][0], per_kind[0][1]), (per_kind[1][0], per_kind[1][1]))
        lookup[cls] = per_kind
    parts = []
    for c, (key, kind, sym, val, length) in enumerate(events):
        cls = 0 if c == 0 else 1
        code = np.where(kind == 0, lookup[cls][0][2][sym], lookup[cls][1][2][sym])
        clen = np.where(kind == 0, lookup[cls][0][3][sym], lookup[cls][1][3][sym])
        parts.append((key, code, clen, val, length))
    key, code, clen, val, length = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(key, kind="stable")
    fields = np.stack([code[order], val[order]], axis=1).reshape(-1)
    widths = np.stack([clen[order], length[order]], axis=1).reshape(-1)
    data = _pack_bits(fields, widths)
    out = bytearray(b"\xff\xd8")
    out += _segment(0xFFE0, b"JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00")
    for tid, q in enumerate(qs):
        out += _segment(0xFFDB, bytes([tid]) + bytes(q.reshape(-1)[ZIGZAG].astype(np.uint8)))
    out += _segment(0xFFC0, struct.pack(">BHHB", 8, h, w, 3) + bytes([1, 0x11, 0, 2, 0x11, 1, 3, 0x11, 1]))
    for cls, ((dc_bits, dc_vals), (ac_bits, ac_vals)) in tables.items():
        out += _segment(0xFFC4, bytes([0x00 | cls]) + bytes(dc_bits) + bytes(dc_vals))
        out += _segment(0xFFC4, bytes([0x10 | cls]) + bytes(ac_bits) + bytes(ac_vals))
    out += _segment(0xFFDA, bytes([3, 1, 0x00, 2, 0x11, 3, 0x11, 0, 63, 0]))
    out += data + b"\xff\xd9"
    return bytes(out)
