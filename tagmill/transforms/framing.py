"""Strip the framing that serial links and relays add to a payload."""

import json
import re

_CHECKSUM_SUFFIX_PATTERN = re.compile(r" crc=[0-9a-fA-F]+\Z")


def strip_framing(payload: str) -> str:
    """Strip NUL padding and any checksum suffix, and unwrap double-encoded JSON."""
    text = _CHECKSUM_SUFFIX_PATTERN.sub("", payload.rstrip("\0"))
    if text.startswith('"'):
        text = json.loads(text)
    if "{" not in text:
        raise ValueError("no JSON object in the frame")
    return text
