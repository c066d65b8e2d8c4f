"""Byte-to-Unicode mapping used by byte-level BPE vocabularies."""

# Printable Latin-1 bytes map to themselves; the rest map to code points starting at U+0100.
_UNPRINTABLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
_BYTE_TO_SYMBOL = {byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}
_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in _BYTE_TO_SYMBOL.items()}
_SYMBOLS = [_BYTE_TO_SYMBOL.get(byte, byte) for byte in range(256)]


def to_symbols(text: bytes) -> str:
    """Encode bytes as byte-level BPE symbols."""
    return text.decode("latin-1").translate(_SYMBOLS)


def to_text(symbols: str) -> str | None:
    """Decode byte-level BPE symbols to text. Return None for invalid UTF-8, such as a partial character."""
    try:
        return symbols.translate(_SYMBOL_TO_BYTE).encode("latin-1").decode()
    except UnicodeError:
        return None
