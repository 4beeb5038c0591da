"""Per-image pixel kernels (NumPy), called from Arrow-batched UDFs.

Images travel between stages as ``(height, width, pixels)`` with ``pixels`` the
row-major RGB bytes, so every kernel is a small function of one image. PNG is
decoded here (zlib inflate plus scanline unfiltering); JPEG files are read by
Spark's own image source (``sporeline.sources.photos``).
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_MAGIC = b"\x89PNG\r\n\x1a\n"
JPEG_MAGIC = b"\xff\xd8\xff"

# Per-channel statistics used to standardize R, G, B inputs of ImageNet-trained backbones.
CHANNEL_MEAN = (0.485, 0.456, 0.406)
CHANNEL_STD = (0.229, 0.224, 0.225)
# One shared scale used by the exported model's input layer: 1 / (0.226 * 255).
EXPORT_SCALE = 1.0 / (0.226 * 255.0)

# Adam7 passes: (row start, column start, row step, column step).
_ADAM7 = ((0, 0, 8, 8), (0, 4, 8, 8), (4, 0, 8, 4), (0, 2, 4, 4), (2, 0, 4, 2), (0, 1, 2, 2), (1, 0, 2, 1))
_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class DecodeError(ValueError):
    """The body is not a complete image in a supported format."""


def sniff(body: bytes | None) -> str:
    if not body:
        return "empty"
    if body.startswith(PNG_MAGIC):
        return "png"
    if body.startswith(JPEG_MAGIC):
        return "jpeg"
    return "other"


def _png_chunks(body: bytes):
    pos = len(PNG_MAGIC)
    while True:
        if pos + 8 > len(body):
            raise DecodeError("truncated chunk header")
        length, kind = struct.unpack(">I4s", body[pos:pos + 8])
        end = pos + 8 + length
        if end + 4 > len(body):
            raise DecodeError("truncated chunk")
        data = body[pos + 8:end]
        (crc,) = struct.unpack(">I", body[end:end + 4])
        if zlib.crc32(kind + data) & 0xFFFFFFFF != crc:
            raise DecodeError("bad chunk checksum")
        yield kind, data
        if kind == b"IEND":
            return
        pos = end + 4


def _unfilter(raw: np.ndarray, rows: int, stride: int, bpp: int) -> np.ndarray:
    out = np.zeros((rows, stride), dtype=np.uint8)
    prior = [0] * stride
    pos = 0
    for y in range(rows):
        ftype = int(raw[pos])
        line = raw[pos + 1:pos + 1 + stride]
        pos += 1 + stride
        if ftype == 0:
            cur = line
        elif ftype == 1:
            padded = np.zeros(-(-stride // bpp) * bpp, dtype=np.int64)
            padded[:stride] = line
            cur = (np.cumsum(padded.reshape(-1, bpp), axis=0) & 0xFF).reshape(-1)[:stride]
        elif ftype == 2:
            cur = (line.astype(np.int64) + np.asarray(prior, dtype=np.int64)) & 0xFF
        elif ftype == 3:
            vals = line.tolist()
            for x in range(stride):
                left = vals[x - bpp] if x >= bpp else 0
                vals[x] = (vals[x] + ((left + prior[x]) >> 1)) & 0xFF
            cur = vals
        elif ftype == 4:
            vals = line.tolist()
            for x in range(stride):
                a = vals[x - bpp] if x >= bpp else 0
                b = prior[x]
                c = prior[x - bpp] if x >= bpp else 0
                pa, pb, pc = abs(b - c), abs(a - c), abs(a + b - 2 * c)
                pred = a if pa <= pb and pa <= pc else (b if pb <= pc else c)
                vals[x] = (vals[x] + pred) & 0xFF
            cur = vals
        else:
            raise DecodeError("bad filter type")
        out[y] = cur
        prior = out[y].tolist()
    return out


def _samples(lines: np.ndarray, width: int, channels: int, depth: int) -> np.ndarray:
    """Scanline bytes to an (h, w, channels) array of integer samples."""
    h = lines.shape[0]
    if depth == 8:
        return lines[:, :width * channels].reshape(h, width, channels).astype(np.int32)
    if depth == 16:
        return lines[:, :width * channels * 2].reshape(h, width, channels, 2).astype(np.int32)[..., 0] * 256 + \
            lines[:, :width * channels * 2].reshape(h, width, channels, 2).astype(np.int32)[..., 1]
    bits = np.unpackbits(lines, axis=1)
    per = bits[:, :width * channels * depth].reshape(h, width * channels, depth)
    weights = 1 << np.arange(depth - 1, -1, -1)
    return (per * weights).sum(axis=2).reshape(h, width, channels).astype(np.int32)


def decode_png(body: bytes) -> np.ndarray:
    """Decode a PNG to an (h, w, 3) uint8 RGB array; alpha is dropped, grey is repeated."""
    if not body.startswith(PNG_MAGIC):
        raise DecodeError("not a PNG")
    header, palette, idat, ended = None, None, [], False
    for kind, data in _png_chunks(body):
        if kind == b"IHDR":
            header = struct.unpack(">IIBBBBB", data)
        elif kind == b"PLTE":
            palette = np.frombuffer(data, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"IDAT":
            idat.append(data)
        elif kind == b"IEND":
            ended = True
    if header is None or not ended or not idat:
        raise DecodeError("incomplete PNG")
    width, height, depth, ctype, _, _, interlace = header
    if ctype not in _CHANNELS or width == 0 or height == 0:
        raise DecodeError("unsupported PNG")
    channels = _CHANNELS[ctype]
    try:
        raw = np.frombuffer(zlib.decompress(b"".join(idat)), dtype=np.uint8)
    except zlib.error as exc:
        raise DecodeError("bad image data") from exc
    bpp = max(1, channels * depth // 8)
    if interlace == 0:
        stride = (width * channels * depth + 7) // 8
        if raw.size < height * (stride + 1):
            raise DecodeError("short image data")
        samples = _samples(_unfilter(raw, height, stride, bpp), width, channels, depth)
    else:
        if raw.size * 8 < height * width * channels * depth:
            raise DecodeError("short image data")
        samples = np.zeros((height, width, channels), dtype=np.int32)
        pos = 0
        for y0, x0, dy, dx in _ADAM7:
            ph, pw = (height - y0 + dy - 1) // dy, (width - x0 + dx - 1) // dx
            if ph <= 0 or pw <= 0:
                continue
            stride = (pw * channels * depth + 7) // 8
            need = ph * (stride + 1)
            if raw.size < pos + need:
                raise DecodeError("short image data")
            lines = _unfilter(raw[pos:pos + need], ph, stride, bpp)
            samples[y0::dy, x0::dx] = _samples(lines, pw, channels, depth)
            pos += need
    if ctype == 3:
        if palette is None:
            raise DecodeError("missing palette")
        idx = samples[..., 0]
        if idx.max(initial=0) >= len(palette):
            raise DecodeError("bad palette index")
        return palette[idx]
    if depth == 16:
        samples = samples >> 8
    elif depth < 8:
        samples = samples * (255 // ((1 << depth) - 1))
    if ctype in (0, 4):
        return np.repeat(samples[..., :1], 3, axis=2).astype(np.uint8)
    return samples[..., :3].astype(np.uint8)


def png_is_complete(body: bytes) -> bool:
    """Chunks intact, IEND present and enough inflated image data; no unfiltering."""
    try:
        header, idat, ended, has_palette = None, [], False, False
        for kind, data in _png_chunks(body):
            if kind == b"IHDR":
                header = struct.unpack(">IIBBBBB", data)
            elif kind == b"PLTE":
                has_palette = True
            elif kind == b"IDAT":
                idat.append(data)
            elif kind == b"IEND":
                ended = True
        if header is None or not ended or not idat or (header[3] == 3 and not has_palette):
            return False
        width, height, depth, ctype, _, _, interlace = header
        if ctype not in _CHANNELS or width == 0 or height == 0:
            return False
        channels = _CHANNELS[ctype]
        raw = zlib.decompress(b"".join(idat))
        if interlace == 0:
            stride = (width * channels * depth + 7) // 8 + 1
            need = height * stride
            if len(raw) >= need and np.frombuffer(raw, dtype=np.uint8)[:need:stride].max(initial=0) > 4:
                return False
        else:
            need = 0
            for y0, x0, dy, dx in _ADAM7:
                ph, pw = (height - y0 + dy - 1) // dy, (width - x0 + dx - 1) // dx
                if ph > 0 and pw > 0:
                    need += ph * ((pw * channels * depth + 7) // 8 + 1)
        return len(raw) >= need
    except (DecodeError, zlib.error, struct.error):
        return False


def is_complete_image(body: bytes | None) -> bool:
    kind = sniff(body)
    if kind == "png":
        return png_is_complete(body)
    if kind == "jpeg":
        return jpeg_is_complete(body)
    return False


def jpeg_is_complete(body: bytes) -> bool:
    """Whether a JPEG has a frame header, a scan and, after it, the end marker.

    Walks the segments by their lengths, so a thumbnail inside one does not count.
    """
    at, framed = 2, False
    while at + 4 <= len(body) and body[at] == 0xFF:
        marker = body[at + 1]
        if marker == 0xFF:
            at += 1
            continue
        if marker == 0xDA:
            return framed and body.find(b"\xff\xd9", at) > 0
        framed |= 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC)
        at += 2 + int.from_bytes(body[at + 2:at + 4], "big")
    return False


def image_header(body: bytes | None) -> tuple[str, int, int] | None:
    """Format, height and width of a complete image, as stored; None for anything else."""
    kind = sniff(body)
    if kind == "png" and png_is_complete(body):
        width, height = struct.unpack(">II", body[16:24])
        return kind, height, width
    if kind == "jpeg" and jpeg_is_complete(body):
        at = 2
        while True:
            marker = body[at + 1]
            if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC):
                return kind, *struct.unpack(">HH", body[at + 5:at + 9])
            at += 1 if marker == 0xFF else 2 + int.from_bytes(body[at + 2:at + 4], "big")
    return None


def cell_means(values: np.ndarray, cells: int = 8) -> np.ndarray:
    """Means of a plane over ``cells`` x ``cells`` equal parts; pixels on a border count by their share."""
    def shares(size: int) -> np.ndarray:
        cuts = np.arange(cells + 1) * size / cells
        pixel = np.arange(size)
        inside = np.minimum(cuts[1:, None], pixel + 1) - np.maximum(cuts[:-1, None], pixel)
        return np.maximum(inside, 0) * cells / size
    return shares(values.shape[0]) @ values @ shares(values.shape[1]).T


def try_decode(body: bytes | None) -> np.ndarray | None:
    """The pixels of a PNG, or None for anything that is not a whole, well-formed one."""
    try:
        return decode_png(body or b"")
    except (DecodeError, ValueError, IndexError, struct.error, zlib.error):
        return None


# ---------------------------------------------------------------- geometry

def _axis_weights(n_in: int, n_out: int, antialias: bool) -> np.ndarray:
    """(n_out, n_in) triangle-filter weights with half-pixel centres.

    Upscaling (or ``antialias=False``) is plain bilinear interpolation with the
    source coordinate clamped to the image; downscaling with antialiasing
    widens the triangle to the scale so every source pixel contributes.
    """
    scale = n_in / n_out
    support = max(scale, 1.0) if antialias else 1.0
    centres = (np.arange(n_out) + 0.5) * scale - 0.5
    src = np.arange(n_in)
    if support == 1.0:
        c = np.clip(centres, 0, n_in - 1)
        w = np.maximum(0.0, 1.0 - np.abs(src[None, :] - c[:, None]))
    else:
        w = np.maximum(0.0, 1.0 - np.abs(src[None, :] - centres[:, None]) / support)
    w /= w.sum(axis=1, keepdims=True)
    return w


def resize(img: np.ndarray, out_h: int, out_w: int, antialias: bool = True) -> np.ndarray:
    """Resize an (h, w, c) array to (out_h, out_w, c), ignoring aspect ratio; float64 result."""
    wy = _axis_weights(img.shape[0], out_h, antialias)
    wx = _axis_weights(img.shape[1], out_w, antialias)
    x = img.astype(np.float64)
    rows = np.tensordot(wy, x, axes=(1, 0))
    return np.tensordot(rows, wx, axes=(1, 1)).transpose(0, 2, 1)


def resize_bytes(img: np.ndarray, side: int, antialias: bool = True) -> np.ndarray:
    out = resize(img, side, side, antialias)
    return np.clip(np.rint(out), 0, 255).astype(np.uint8)


def flip(img: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    if horizontal:
        img = img[:, ::-1]
    if vertical:
        img = img[::-1]
    return img


def rot90(img: np.ndarray, k: int) -> np.ndarray:
    """k counter-clockwise quarter turns."""
    return np.rot90(img, k % 4, axes=(0, 1))


def normalize_chw(img: np.ndarray, mean=CHANNEL_MEAN, std=CHANNEL_STD) -> np.ndarray:
    """(x / 255 - mean_c) / std_c, reordered to channel-major (C, H, W)."""
    x = img.astype(np.float64) / 255.0
    x = (x - np.asarray(mean)) / np.asarray(std)
    return np.transpose(x, (2, 0, 1))


def scale_hwc(img: np.ndarray, scale, bias) -> np.ndarray:
    return img.astype(np.float64) * np.asarray(scale, dtype=np.float64) + np.asarray(bias, dtype=np.float64)


def denormalize_chw(values: np.ndarray, mean=CHANNEL_MEAN, std=CHANNEL_STD) -> np.ndarray:
    """Invert normalize_chw: back to [0, 1], clipped, in (H, W, C) layout."""
    x = values * np.asarray(std)[:, None, None] + np.asarray(mean)[:, None, None]
    return np.transpose(np.clip(x, 0.0, 1.0), (1, 2, 0))


def from_bytes(height: int, width: int, pixels: bytes) -> np.ndarray:
    return np.frombuffer(pixels, dtype=np.uint8).reshape(height, width, 3)


def encode_png(img: np.ndarray) -> bytes:
    """A minimal RGB PNG (filter 0), used by tests to build bodies."""
    h, w, _ = img.shape
    raw = b"".join(b"\x00" + img[y].astype(np.uint8).tobytes() for y in range(h))

    def chunk(kind: bytes, data: bytes) -> bytes:
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    return (PNG_MAGIC + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))
