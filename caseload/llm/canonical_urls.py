"""URL canonicalisation based on RFC 3986, section 6.2, so that equivalent URLs cannot bypass filter rules."""

import re
import string

_PERCENT_ESCAPE_PATTERN = re.compile(rb"%([0-9A-Fa-f]{2})")
_PORT_PATTERN = re.compile(rb":[0-9]*+\Z")
# Bytes that are safe to percent-decode: the unreserved characters and all non-ASCII bytes.
_UNRESERVED_BYTES = frozenset(
    [*(string.ascii_letters + string.digits + "-._~").encode(), *range(128, 256)]
)


def canonical(host_and_path: bytes) -> bytes:
    """Return the canonical form of a URL's host and path.

    Strips userinfo, port and trailing dots from the host, decodes unnecessary percent-escapes, and resolves empty
    and dot segments. ASCII letters in the host are lowercased, remaining escapes in the path are uppercased, and
    an empty path becomes ``/``.
    """
    authority, _, path = _PERCENT_ESCAPE_PATTERN.sub(
        _normalize_escape, host_and_path
    ).partition(b"/")
    host = _PORT_PATTERN.sub(b"", authority.rpartition(b"@")[2]).rstrip(b".").lower()
    resolved_segments = []
    needs_trailing_slash = False
    for segment in path.split(b"/"):
        needs_trailing_slash = segment in (b"", b".", b"..")
        if not needs_trailing_slash:
            resolved_segments.append(segment)
        elif segment == b".." and resolved_segments:
            resolved_segments.pop()
    return b"/".join([host, *resolved_segments]) + b"/" * needs_trailing_slash


def _normalize_escape(escape: re.Match) -> bytes:
    byte = int(escape[1], 16)
    return bytes([byte]) if byte in _UNRESERVED_BYTES else escape[0].upper()
