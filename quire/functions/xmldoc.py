"""Per-document XML handling, run inside Spark tasks.

Spark's XML built-ins cannot judge XML 1.0 well-formedness, honour the encoding a document
declares, skip a named external DTD, or drop an entity that only that DTD could declare. This
module does exactly those things with the standard library's expat parser, one document at a
time, and hands Spark small, flat results: an error text, the nodes found at a few wanted
paths, and optionally the document re-serialised as plain UTF-8 XML for Spark's XPath
functions. All selection logic (first, last, by attribute, typing) stays in Spark.
"""

from __future__ import annotations

import codecs
import re
from xml.parsers import expat

UTF8_BOM = b"\xef\xbb\xbf"

UTF16_BOMS = (b"\xff\xfe", b"\xfe\xff")

_XML_DECLARATION = re.compile(rb"\A<\?xml\s[^>]*\?>")
_STANDALONE = re.compile(rb"\sstandalone\s*=\s*[\"']yes[\"']")
_WHITE = " \t\r\n"
_WHITE_RUN = re.compile(f"[{_WHITE}]+")
_PARSER_ENCODINGS = ("utf-8", "ascii", "iso8859-1")

# Encoding name in an XML declaration, read from the raw bytes.
_DECLARED_ENCODING = re.compile(rb"\A<\?xml[^>]*?\sencoding\s*=\s*[\"']([A-Za-z][A-Za-z0-9._-]*)[\"']")


def declared_encoding(data: bytes) -> str:
    """The encoding named by the XML declaration, or UTF-8 when none is named or it is unknown."""
    body = data[len(UTF8_BOM):] if data.startswith(UTF8_BOM) else data
    match = _DECLARED_ENCODING.match(body)
    if match:
        name = match.group(1).decode("ascii")
        try:
            return codecs.lookup(name).name
        except LookupError:
            pass
    return "utf-8"


def decode_document(data: bytes, errors: str = "replace") -> str:
    """Bytes to text by the byte-order mark (which is removed), else by the declared encoding.

    Undecodable input becomes U+FFFD, one per maximal ill-formed subsequence.
    """
    if data[:2] in UTF16_BOMS:
        return data.decode("utf-16", errors)
    if data.startswith(UTF8_BOM):
        return data[len(UTF8_BOM):].decode("utf-8", errors)
    return data.decode(declared_encoding(data), errors)


def _readable(data: bytes) -> bytes:
    """The document in a form the parser reads by itself.

    The parser knows few encodings, and takes ``standalone="yes"`` as a promise that an entity
    only the external DTD declares is an error. A document with either is decoded here and handed
    on as UTF-8 without its XML declaration.
    """
    declaration = _XML_DECLARATION.match(data[len(UTF8_BOM):] if data.startswith(UTF8_BOM) else data)
    if data[:2] in UTF16_BOMS or declaration and (
            declared_encoding(data) not in _PARSER_ENCODINGS or _STANDALONE.search(declaration[0])):
        return _DECLARATION.sub("", decode_document(data, "strict"), count=1).encode("utf-8")
    return data


def _escape_text(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _escape_attr(text: str) -> str:
    return (text.replace("&", "&amp;").replace("<", "&lt;").replace('"', "&quot;")
            .replace("\t", "&#9;").replace("\n", "&#10;").replace("\r", "&#13;"))


class _Scan:
    """Collects what one expat pass over a document yields.

    Only subtrees that can lead to a wanted path are tracked, and character data is delivered
    to Python only while a wanted element is open (or when serialising), so most of a large
    document is handled inside expat.
    """

    def __init__(self, parser, wanted: dict[str, str | None], leads: frozenset[str], serialise: bool,
                 stop_after: frozenset[str] | None = None):
        self.parser = parser
        self.wanted = wanted
        self.leads = leads
        self.stop_after = stop_after
        self.closed: set[str] = set()
        self.serialise = serialise
        self.paths: list[str | None] = []
        self.open_nodes: list[dict] = []
        self.nodes: list[dict] = []
        self.out: list[str] = []

    def start(self, name, attrs):
        if not self.paths:
            path = ""
        else:
            parent = self.paths[-1]
            if parent is None and not self.serialise:
                self.paths.append(None)
                return
            path = None if parent is None else (name if parent == "" else f"{parent}/{name}")
            if path is not None and path not in self.wanted and path not in self.leads:
                path = None
        self.paths.append(path)
        if path is not None and path in self.wanted:
            key_attr = self.wanted[path]
            key = None
            if key_attr is not None:
                for i in range(0, len(attrs), 2):
                    if attrs[i] == key_attr:
                        key = attrs[i + 1]
                        break
            node = {"id": len(self.nodes), "path": path, "key": key, "chunks": [],
                    "anc": [n["id"] for n in self.open_nodes]}
            self.nodes.append(node)
            self.open_nodes.append(node)
            if not self.serialise and len(self.open_nodes) == 1:
                self.parser.CharacterDataHandler = self.chars
        if self.serialise:
            parts = ["<", name]
            for i in range(0, len(attrs), 2):
                parts.append(f' {attrs[i]}="{_escape_attr(attrs[i + 1])}"')
            parts.append(">")
            self.out.append("".join(parts))

    def end(self, name):
        path = self.paths.pop()
        if path is not None and path in self.wanted:
            self.open_nodes.pop()
            if not self.serialise and not self.open_nodes:
                self.parser.CharacterDataHandler = None
        if self.stop_after is not None and path in self.stop_after:
            self.closed.add(path)
            if self.closed == self.stop_after:
                raise _Complete()
        if self.serialise:
            self.out.append(f"</{name}>")

    def chars(self, data):
        for node in self.open_nodes:
            node["chunks"].append(data)
        if self.serialise:
            self.out.append(_escape_text(data))

    def comment(self, data):
        if self.serialise:
            self.out.append(f"<!--{data}-->")

    def pi(self, target, data):
        if self.serialise:
            self.out.append(f"<?{target} {data}?>" if data else f"<?{target}?>")


def wanted_leads(wanted: dict[str, str | None] | None) -> frozenset[str]:
    """Every proper ancestor path of the wanted paths: the subtrees worth following."""
    return frozenset(p.rsplit("/", i)[0] for p in (wanted or {}) for i in range(1, p.count("/") + 1))


def _fails_after_root(data: bytes) -> bool:
    """Whether a malformed document's root element had closed before the error (malformed
    documents are few, so this second pass is cheap overall)."""
    depth = [0, False]

    def start(name, attrs):
        depth[0] += 1

    def end(name):
        depth[0] -= 1
        depth[1] = depth[1] or depth[0] == 0

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = start, end
    try:
        parser.Parse(bytes(data), True)
    except (expat.ExpatError, ValueError, LookupError):
        pass
    return depth[1]


def scan_document(data: bytes | None, wanted: dict[str, str | None] | None = None,
                  serialise: bool = False, leads: frozenset[str] | None = None,
                  ) -> tuple[str | None, list[dict], str | None]:
    """Parse one document once.

    Returns ``(error, nodes, xml)``. ``error`` is None for a well-formed XML 1.0 document and a
    reason otherwise. ``nodes`` holds, in document order, every element whose path below the root
    (root name excluded, e.g. ``front/journal-meta/issn``) is a key of ``wanted``: its id, path,
    the value of the attribute ``wanted[path]`` names, its full descendant text, the ids of
    wanted ancestors, and ``kids``: the first text of each wanted path below it. ``xml`` is the document re-serialised without prolog or DOCTYPE, with every
    entity resolved, when ``serialise`` is set. ``leads`` may pass ``wanted_leads(wanted)``
    computed once for many documents.

    An external DTD is never fetched. When a document names one, a reference to an entity
    declared nowhere is dropped, as a validating parser without the DTD would skip it.
    """
    if data is None:
        return "no content", [], None
    try:
        data = _readable(bytes(data))
    except UnicodeError as err:
        return f"unreadable document: {err}", [], None
    wanted = wanted or {}
    if serialise and not wanted:
        # Most documents need no rewriting for an XPath engine: judge them at expat's speed and
        # hand over the decoded text without its prolog.
        error = _parse(expat.ParserCreate(), data)
        if error is not None:
            return error, [], None
        plain = _plain_text(data)
        if plain is not None:
            return None, [], plain
    tops = _stop_after(data, wanted) if wanted and not serialise else None
    if tops is not None or not (wanted or serialise):
        # Judge the whole document without Python callbacks (expat's own speed) ...
        error = _parse(expat.ParserCreate(), data)
        if error is not None or not wanted:
            return error, [], None
    # ... then collect nodes, stopping early when the wanted subtrees are known to be complete.
    parser = expat.ParserCreate()
    parser.ordered_attributes = True
    parser.buffer_text = True
    scan = _Scan(parser, wanted, wanted_leads(wanted) if leads is None else leads, serialise, tops)
    parser.StartElementHandler = scan.start
    parser.EndElementHandler = scan.end
    if serialise:
        parser.CharacterDataHandler = scan.chars
        parser.CommentHandler = scan.comment
        parser.ProcessingInstructionHandler = scan.pi
    error = _parse(parser, data)
    if error is not None:
        return error, [], None
    return None, _finished_nodes(scan.nodes), ("".join(scan.out) if serialise else None)


def document_structure(data: bytes | None) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Every element and attribute path of one document, as ``(path, occurrences, filled ones)``.

    The error is that of ``scan_document``. An element is filled if there is more than white space
    anywhere below it. Namespace declarations and attributes that only a DTD gives are left out.
    """
    error, _, _ = scan_document(data)
    if error is not None:
        return error, []
    counts: dict[str, list[int]] = {}
    above = [["", False]]

    def count(path: str, filled: bool) -> None:
        found = counts.setdefault(path, [0, 0])
        found[0] += 1
        found[1] += filled

    def start(name: str, attributes: dict[str, str]) -> None:
        path = f"{above[-1][0]}/{name}"
        for key, value in attributes.items():
            if key != "xmlns" and not key.startswith("xmlns:"):
                count(f"{path}/@{key}", bool(value.strip(_WHITE)))
        above.append([path, False])

    def text(part: str) -> None:
        above[-1][1] = above[-1][1] or bool(part.strip(_WHITE))

    def end(_: str) -> None:
        path, filled = above.pop()
        above[-1][1] = above[-1][1] or filled
        count(path, filled)

    parser = expat.ParserCreate()
    parser.specified_attributes = True
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text
    _parse(parser, _readable(bytes(data)))
    return None, [(path, *found) for path, found in counts.items()]


# Where an article's readable text lies, below the root: its title, and titles and paragraphs of these parts.
TITLE_PATH = ["front", "article-meta", "title-group", "article-title"]
TEXT_PARTS = (["front", "article-meta", "abstract"], ["body"])
TEXT_ELEMENTS = ("title", "p")


def document_text(data: bytes | None) -> tuple[str | None, str]:
    """The readable lines of one article, each ended by LF, in the order in which their elements begin.

    The error is that of ``scan_document``. A title or paragraph inside another is a later line of
    its own. White space in a line becomes single spaces; empty lines are left out.
    """
    error, _, _ = scan_document(data)
    if error is not None:
        return error, ""
    names: list[str] = []
    lines: list[list[str]] = []
    open_lines: list[tuple[int, list[str]]] = []

    def start(name: str, _: dict[str, str]) -> None:
        below = names[1:]
        names.append(name)
        inside = bool(open_lines) or any(below[:len(part)] == part for part in TEXT_PARTS)
        if names[1:] == TITLE_PATH or name in TEXT_ELEMENTS and inside:
            lines.append([])
            open_lines.append((len(names), lines[-1]))

    def text(part: str) -> None:
        if open_lines:
            open_lines[-1][1].append(part)

    def end(_: str) -> None:
        if open_lines and open_lines[-1][0] == len(names):
            open_lines.pop()
        names.pop()

    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler, parser.CharacterDataHandler = start, end, text
    _parse(parser, _readable(bytes(data)))
    plain = (_WHITE_RUN.sub(" ", "".join(line)).strip(" ") for line in lines)
    return None, "".join(f"{line}\n" for line in plain if line)


def _finished_nodes(found: list[dict]) -> list[dict]:
    """Output nodes in document order; each lists the first text of every wanted path below it
    (``kids``, keyed by the path relative to the node), so children need no search later."""
    nodes = [{"id": n["id"], "path": n["path"], "key": n["key"], "text": "".join(n["chunks"]),
              "anc": n["anc"], "kids": {}} for n in found]
    for node in nodes:
        for ancestor in node["anc"]:
            above = nodes[ancestor]
            above["kids"].setdefault(node["path"][len(above["path"]) + 1:], node["text"])
    for node in nodes:
        node["kids"] = [{"path": path, "text": text} for path, text in node["kids"].items()]
    return nodes


# An XML declaration, and a DOCTYPE that names an external DTD only (no internal subset).
_DECLARATION = re.compile(r"\A\s*<\?xml\s[^>]*\?>")
_EXTERNAL_DOCTYPE = re.compile(r"<!DOCTYPE\s+[^\s>\[]+(?:\s+(?:SYSTEM|PUBLIC)(?:\s+(?:\"[^\"]*\"|'[^']*'))+)?\s*>")
# What may stand before it: white space, comments and processing instructions.
_BEFORE_DOCTYPE = re.compile(r"\A(?:\s|<!--.*?-->|<\?.*?\?>)*", re.S)
# A reference to anything but the five predefined entities or a character.
_OTHER_ENTITY = re.compile(r"&(?!(?:amp|lt|gt|apos|quot);|#)")


def _plain_text(data: bytes) -> str | None:
    """A well-formed document's decoded text without XML declaration or DOCTYPE, when that is
    all an XPath engine needs: no internal DTD subset and no entity but the predefined ones.
    None when the document must be re-serialised instead."""
    if b"\x00" in data[:4]:
        return None  # UTF-16 without a byte-order mark: let the parser's own decoding rewrite it
    text = decode_document(data)
    if _OTHER_ENTITY.search(text):
        return None
    start = _BEFORE_DOCTYPE.match(text).end()
    if text.startswith("<!DOCTYPE", start):
        doctype = _EXTERNAL_DOCTYPE.match(text, start)
        if doctype is None:
            return None
        text = text[:start] + text[doctype.end():]
    return _DECLARATION.sub("", text, count=1)


# Root children that hold each set of wanted paths, computed once per set.
_TOPS: dict[tuple[str, ...], frozenset[str]] = {}


class _Complete(Exception):
    """Raised by a handler once every wanted subtree has been read."""


def _parse(parser, data: bytes) -> str | None:
    """Run ``parser`` over ``data``; the reason it is not well-formed, or None."""
    try:
        parser.Parse(data, True)
    except _Complete:
        return None
    except expat.ExpatError as err:
        where = "markup after the root element" if _fails_after_root(data) else "malformed XML"
        return f"{where}: {err}"
    except (ValueError, LookupError) as err:
        return f"unreadable document: {err}"
    return None


def _stop_after(data: bytes, wanted: dict[str, str | None]) -> frozenset[str] | None:
    """The root children below which all wanted paths lie, when reading may stop once they have
    closed: each start tag of those names occurs exactly once in the bytes, and their end tags
    lie in the first half of the document (otherwise one full pass is cheaper than two). None
    means read everything; so does a name that occurs zero or several times, or a text that is
    not ASCII-based, so the result is always exact."""
    key = tuple(wanted)
    tops = _TOPS.get(key)
    if tops is None:
        tops = _TOPS.setdefault(key, frozenset(p.split("/", 1)[0] for p in wanted))
    last_end = 0
    for top in tops:
        name = top.encode("utf-8")
        # Every start tag of the name contains these bytes, so a count of one leaves at most one
        # such element; a false match (a longer name, a comment) only forces the full pass.
        if data.count(b"<" + name) != 1:
            return None
        end = data.find(b"</" + name)
        if end < 0:
            return None
        last_end = max(last_end, end)
    return tops if last_end * 2 <= len(data) else None
