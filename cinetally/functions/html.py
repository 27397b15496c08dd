"""Article text of a web page: the text of the first ``div`` with class ``post-content``.

Markup is too irregular for regular expressions (unclosed ``<p>``, ``</p>`` inside
scripts, nested ``div``s), so each page goes through the standard library's
streaming HTML tokenizer. The work runs in small batches of pages on the executors.
"""

from __future__ import annotations

from html.parser import HTMLParser

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NO_CONTENT = "no content element"
CONTENT_CLASS = "post-content"
_SKIPPED = frozenset({"script", "style"})


class _ContentText(HTMLParser):
    """Collects the text inside the first ``div`` whose class list holds a token."""

    def __init__(self, token: str) -> None:
        super().__init__(convert_charrefs=True)
        self.token = token
        self.depth = 0
        self.found = False
        self.done = False
        self.skipping = 0
        self.parts: list[str] = []

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if not self.found:
            if tag == "div":
                cls = next((v for k, v in attrs if k == "class"), None) or ""
                if self.token in cls.split():
                    self.found = True
                    self.depth = 1
            return
        if tag == "div":
            self.depth += 1
        elif tag in _SKIPPED:
            self.skipping += 1

    def handle_startendtag(self, tag, attrs):
        if tag == "div":
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if not self.found or self.done:
            return
        if tag == "div":
            self.depth -= 1
            if self.depth == 0:
                self.done = True
        elif tag in _SKIPPED and self.skipping:
            self.skipping -= 1

    def handle_data(self, data):
        if self.found and not self.done and not self.skipping:
            self.parts.append(data)


def content_text(html: str | None, token: str = CONTENT_CLASS) -> tuple[str | None, str | None]:
    """``(article, error)`` for one page; ``(None, 'no content element')`` without the element."""
    if html is None:
        return None, None
    parser = _ContentText(token)
    parser.feed(html)
    parser.close()
    if not parser.found:
        return None, NO_CONTENT
    return "".join(parser.parts).strip(), None


_CONTENT_TYPE = T.StructType(
    [T.StructField("article", T.StringType()), T.StructField("error", T.StringType())]
)


# Pages differ much in length. Without Arrow they reach Python a hundred at a time, so a worker's memory
# follows neither the size of the table nor the session's Arrow batches of ten thousand rows.
_extract = F.udf(content_text, _CONTENT_TYPE, useArrow=False)


def extract_content(html: Column | str) -> Column:
    """Struct ``(article, error)`` of the page's content element, as described above."""
    return _extract(F.col(html) if isinstance(html, str) else html)
