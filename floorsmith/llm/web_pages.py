"""Parse raw HTTP responses and extract the page text, title and links."""

import html
import re
import zlib
from contextlib import suppress
from typing import NamedTuple

# Elements that start a new line of text.
_BLOCK_TAG_NAMES = (
    "address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|figure|footer|form|h[1-6]|header|"
    "hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul"
)
# No pattern scans past the next "<" and then fails, which avoids quadratic time on malformed HTML.
_ATTRIBUTES = r"""(?:[^<>"']++|"[^<"]*+"|'[^<']*+'|["'])*+"""
_HIDDEN_CONTENT = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|template|title)\b{_ATTRIBUTES}>(.*?)(?:</\1\s*>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_BLOCK_TAG = re.compile(rf"</?(?:{_BLOCK_TAG_NAMES})\b{_ATTRIBUTES}>", re.IGNORECASE)
_OTHER_TAG = re.compile(rf"<[/!?a-zA-Z]{_ATTRIBUTES}>")
_LINK = re.compile(
    r"""<a\s(?:[^<>]*?\s)?href\s*+=\s*+(?:"([^<"]*+)"|'([^<']*+)'|([^\s<>]++))""",
    re.IGNORECASE,
)
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]+)[^\r\n]*\r\n")


class Response(NamedTuple):
    """An HTTP response: status line, ordered header fields and raw body."""

    status_line: str
    fields: list[tuple[str, str]]
    body: bytes


class Page(NamedTuple):
    """A page's title, visible text and unresolved link targets."""

    title: str | None
    text: str
    links: list[str]


def parse_fields(header: str) -> tuple[str, list[tuple[str, str]]]:
    """Parse an HTTP or WARC header into its first line and fields, unfolding continuation lines."""
    normalized = header.replace("\r\n", "\n").replace("\r", " ")
    first_line, *lines = normalized.replace("\n ", " ").replace("\n\t", " ").split("\n")
    pairs = (line.partition(":") for line in lines)
    return first_line, [
        (name.strip(), value.strip()) for name, colon, value in pairs if colon
    ]


def parse_response(block: bytes) -> Response:
    """Parse a response record's content block. A non-HTTP block is returned whole as the body."""
    if not block.startswith(b"HTTP/"):
        return Response("", [], block)
    header, *body = _HEADER_END.split(block, maxsplit=1)
    return Response(*parse_fields(header.decode("latin-1")), b"".join(body))


def extract_page(response: Response) -> Page | None:
    """Extract an HTML or plain-text page. Return None for other types or if decompression fails."""
    headers = {name.lower(): value.lower() for name, value in response.fields}
    content_type = headers.get("content-type", "")
    if "html" not in content_type and not content_type.startswith("text/plain"):
        return None
    body = response.body
    if "chunked" in headers.get("transfer-encoding", ""):
        body = _dechunk(body)
    if headers.get("content-encoding", "") not in ("", "identity"):
        try:
            body = zlib.decompressobj(32 + zlib.MAX_WBITS).decompress(body)
        except zlib.error:
            return None
    content = _decode(body, content_type)
    return _parse_html(content) if "html" in content_type else Page(None, content, [])


def _dechunk(body: bytes) -> bytes:
    """Decode chunked transfer encoding, unless the crawler already did but left the header."""
    chunks, offset = [], 0
    while size_line := _CHUNK_SIZE.match(body, offset):
        end = size_line.end() + int(size_line[1], 16)
        chunks.append(body[size_line.end() : end])
        offset = min(end + 2, len(body))
    return b"".join(chunks) if chunks else body


def _decode(body: bytes, content_type: str) -> str:
    """Decode using the charset from Content-Type or the start of the body, defaulting to UTF-8."""
    if charset_match := _CHARSET.search(content_type.encode()) or _CHARSET.search(
        body, 0, 1024
    ):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset_match[1].decode(), errors="replace")
    return body.decode(errors="replace")


def _parse_html(markup: str) -> Page:
    # The split yields repeating triples: visible markup, hidden tag name, hidden tag content.
    parts = _HIDDEN_CONTENT.split(markup)
    hidden = zip(parts[1::3], parts[2::3])
    titles = (text for name, text in hidden if name and name.lower() == "title")
    title = next((" ".join(html.unescape(text).split()) for text in titles), None)
    visible = "".join(parts[::3]).replace("\n", " ")
    links = [
        html.unescape("".join(href_groups)) for href_groups in _LINK.findall(visible)
    ]
    plain_text = html.unescape(_OTHER_TAG.sub("", _BLOCK_TAG.sub("\n", visible)))
    lines = (" ".join(line.split()) for line in plain_text.split("\n") if line)
    return Page(title, "\n".join(filter(None, lines)), links)
