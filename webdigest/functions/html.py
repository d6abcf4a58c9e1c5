"""HTML to text blocks and links, with a tolerant tree builder's rules.

Pages are parsed with the standard library's ``html.parser`` tokenizer and a
small element stack that follows these rules:

* Blocks are the elements named in ``tags`` (by default ``p``, ``h1``, ``h2``,
  ``h3``, any case) in start-tag order.
* A block's text is all text inside it with entities decoded; comments,
  scripts and styles add nothing, inline tags and ``<br>`` add no separator.
* A text node made only of ASCII white space becomes ``"\\n"`` if it holds a
  newline and ``" "`` otherwise (not inside ``pre`` or ``textarea``).
* No element closes implicitly: an end tag closes the nearest open element of
  its name and everything opened since; a stray end tag is ignored; the end of
  input closes everything.  So nested matches repeat text:
  ``<p>A<p>B</p><p>C</p>`` has blocks ``ABC``, ``B`` and ``C``.
* With ``nested=False`` each text node belongs only to its innermost block.

The parser runs inside Arrow-batched pandas UDFs; everything around it (strip,
join, explode, counting) is Spark SQL.  The UDFs are marked non-deterministic
so that Catalyst never duplicates a call into an inferred filter.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Elements that cannot have content; they close as soon as they open.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source track wbr "
    "basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose text is not page text.
HIDDEN_TEXT_TAGS = frozenset({"script", "style"})
# Elements inside which white space is kept as written.
PRESERVE_WS_TAGS = frozenset({"pre", "textarea"})
ASCII_SPACES = frozenset(" \n\t\x0c\r")
DEFAULT_BLOCK_TAGS = ("p", "h1", "h2", "h3")


class _PageParser(HTMLParser):
    """Collects block texts and/or ``<a href>`` values of one document."""

    def __init__(self, block_tags=DEFAULT_BLOCK_TAGS, nested=True, want_blocks=True, want_links=False):
        super().__init__(convert_charrefs=True)
        self.block_tags = frozenset(block_tags)
        self.nested = nested
        self.want_blocks = want_blocks
        self.want_links = want_links
        self.stack: list[tuple[str, int]] = []  # (tag, block index or -1)
        self.open_tags: Counter[str] = Counter()  # tells stray end tags without a look at the stack
        self.hidden = 0
        self.preserve = 0
        self.pending: list[str] = []
        # nested mode: shared text pieces and per-block [start, end) ranges
        self.pieces: list[str] = []
        self.starts: list[int] = []
        self.ends: list[int | None] = []
        # flat mode: one list of pieces per block
        self.flat: list[list[str]] = []
        self.open_blocks: list[int] = []
        self.links: list[str] = []

    def parse_marked_section(self, i, report=1):
        """An unknown ``<![...]>`` section is skipped up to its end, like a comment."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.rawdata.find(">", i) + 1 or -1

    # -- text ---------------------------------------------------------------
    def handle_data(self, data):
        self.pending.append(data)

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.hidden or not self.want_blocks or not self.open_blocks:
            return
        if not self.preserve and all(ch in ASCII_SPACES for ch in text):
            text = "\n" if "\n" in text else " "
        if self.nested:
            self.pieces.append(text)
        else:
            self.flat[self.open_blocks[-1]].append(text)

    # -- structure ----------------------------------------------------------
    def _open(self, tag, attrs):
        self._flush()
        if self.want_links and tag == "a":
            href = None
            for name, value in attrs:
                if name == "href":
                    href = "" if value is None else value
            if href is not None:
                self.links.append(href)
        if tag in VOID_TAGS:
            return False
        block = -1
        if self.want_blocks and tag in self.block_tags:
            block = len(self.starts)
            self.starts.append(len(self.pieces))
            self.ends.append(None)
            self.flat.append([])
            self.open_blocks.append(block)
        self.stack.append((tag, block))
        self.open_tags[tag] += 1
        if tag in HIDDEN_TEXT_TAGS:
            self.hidden += 1
        if tag in PRESERVE_WS_TAGS:
            self.preserve += 1
        return True

    def _pop_to(self, tag):
        # Each element is opened and closed once, so a page takes time in proportion to its tags.
        name = None
        while self.open_tags[tag] and name != tag:
            name, block = self.stack.pop()
            self.open_tags[name] -= 1
            if block >= 0:
                self.ends[block] = len(self.pieces)
                self.open_blocks.pop()
            if name in HIDDEN_TEXT_TAGS:
                self.hidden -= 1
            if name in PRESERVE_WS_TAGS:
                self.preserve -= 1

    def handle_starttag(self, tag, attrs):
        self._open(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        if self._open(tag, attrs):
            self._pop_to(tag)

    def handle_endtag(self, tag):
        self._flush()
        if tag in VOID_TAGS:
            return
        self._pop_to(tag)

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    # -- results ------------------------------------------------------------
    def finish(self):
        self.close()
        self._flush()
        while self.stack:
            self._pop_to(self.stack[-1][0])

    def blocks(self) -> list[str]:
        if self.nested:
            return ["".join(self.pieces[s:e]) for s, e in zip(self.starts, self.ends)]
        return ["".join(parts) for parts in self.flat]

    def stripped_lengths(self) -> list[int]:
        """Lengths of the stripped nested blocks, without building their text.

        Nested blocks repeat text, so a page of unclosed blocks has far more
        block text than it has characters; a block's length is the difference
        of two running sums, less the white space at its ends.
        """
        sums = [0, *accumulate(map(len, self.pieces))]
        ink = [bool(text.strip()) for text in self.pieces]
        # The first piece with ink from each position on, and the last one before it.
        following = [len(ink)] * (len(ink) + 1)
        for i in range(len(ink) - 1, -1, -1):
            following[i] = i if ink[i] else following[i + 1]
        before = [-1, *accumulate((i if has else -1 for i, has in enumerate(ink)), max)]
        lead = [len(text) - len(text.lstrip()) for text in self.pieces]
        trail = [len(text) - len(text.rstrip()) for text in self.pieces]
        lengths = []
        for start, end in zip(self.starts, self.ends):
            first, last = following[start], before[end]
            lengths.append(sums[last + 1] - sums[first] - lead[first] - trail[last] if first < end else 0)
        return lengths


def parse_blocks(html: str | None, nested: bool = True, block_tags=DEFAULT_BLOCK_TAGS) -> list[str] | None:
    """Raw (unstripped) texts of the blocks of one document, in start-tag order."""
    if html is None:
        return None
    parser = _PageParser(block_tags=block_tags, nested=nested)
    parser.feed(html)
    parser.finish()
    return parser.blocks()


def measure_blocks(html: str) -> tuple[int, int, int]:
    """Number of blocks, of blocks empty after stripping, and length of the joined text with a newline after each."""
    parser = _PageParser()
    parser.feed(html)
    parser.finish()
    lengths = parser.stripped_lengths()
    return len(lengths), lengths.count(0), sum(lengths) + len(lengths)


def parse_links(html: str | None) -> list[str] | None:
    """``href`` values of ``<a>`` start tags in document order, entity-decoded."""
    if html is None:
        return None
    parser = _PageParser(want_blocks=False, want_links=True)
    parser.feed(html)
    parser.finish()
    return parser.links


def _blocks_udf(nested: bool, block_tags: tuple[str, ...]):
    @F.pandas_udf(T.ArrayType(T.StringType()))
    def blocks(html: pd.Series) -> pd.Series:
        return html.map(lambda h: parse_blocks(h, nested=nested, block_tags=block_tags), na_action="ignore")

    return blocks.asNondeterministic()


_BLOCK_UDFS: dict = {}


def text_blocks(html: Column, nested: bool = True, block_tags=DEFAULT_BLOCK_TAGS) -> Column:
    """``array<string>`` of raw block texts of an HTML column (null stays null)."""
    key = (bool(nested), tuple(t.lower() for t in block_tags))
    if key not in _BLOCK_UDFS:
        _BLOCK_UDFS[key] = _blocks_udf(*key)
    return _BLOCK_UDFS[key](html)


@F.pandas_udf(T.StructType().add("n_blocks", T.IntegerType()).add("n_empty", T.IntegerType()).add("text_chars", T.LongType()))
def _measures(html: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_blocks(h) for h in html], columns=["n_blocks", "n_empty", "text_chars"])


_measures_udf = _measures.asNondeterministic()


def block_measures(html: Column) -> Column:
    """``struct<n_blocks, n_empty, text_chars>`` of the nested blocks of an HTML column without nulls."""
    return _measures_udf(html)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _links(html: pd.Series) -> pd.Series:
    return html.map(parse_links, na_action="ignore")


# Marked non-deterministic only so the optimizer never copies the call: filters
# it infers (such as "array not empty" before an explode) would otherwise run
# the parser a second time below a repartition.
_links_udf = _links.asNondeterministic()


def page_hrefs(html: Column) -> Column:
    """``array<string>`` of the ``href`` of every ``<a>`` that has one, in order."""
    return _links_udf(html)
