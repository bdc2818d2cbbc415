"""Per-page HTML walkers for saved sportsbook pages.

These are the only per-row Python helpers in the library.  Each call walks
one page with the standard library's ``html.parser`` and returns plain
tuples; Spark feeds pages in Arrow batches (see :mod:`touchback.operators.props`)
and does all cleaning, typing and aggregation itself.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Markup of the player-props card.
CARD_LABEL = "game_category_Player Stats"
CARD_CLASSES = {"sportsbook-responsive-card-container__card", "selected"}
TITLE_CLASS = "sportsbook-event-accordion__title"
CELL_CLASSES = {"game-props-card17__cell", "double"}
LABEL_CLASS = "sportsbook-outcome-cell__label"
ODDS_CLASSES = {"sportsbook-odds", "american", "default-color"}
# An expanded accordion: the class attribute must be exactly this text.
EXPANDED_ACCORDION = "sportsbook-event-accordion__wrapper expanded"

VOID_TAGS = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                       "meta", "source", "track", "wbr"})


class _Walker(HTMLParser):
    """Tracks open elements and routes text into open captures."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[str] = []
        self.captures: list[tuple[int, list[str]]] = []

    def capture(self) -> list[str]:
        parts: list[str] = []
        self.captures.append((len(self.stack) - 1, parts))
        return parts

    def handle_starttag(self, tag, attrs):
        if tag in VOID_TAGS:
            self.on_open(tag, dict(attrs), void=True)
            return
        self.stack.append(tag)
        self.on_open(tag, dict(attrs), void=False)

    def handle_startendtag(self, tag, attrs):
        self.on_open(tag, dict(attrs), void=True)

    def handle_endtag(self, tag):
        if tag not in self.stack:
            return
        depth = len(self.stack) - 1 - self.stack[::-1].index(tag)
        self.captures = [(d, p) for d, p in self.captures if d < depth]
        self.on_close(depth)
        del self.stack[depth:]

    def handle_data(self, data):
        for _, parts in self.captures:
            parts.append(data)

    def on_open(self, tag, attrs, void):
        pass

    def on_close(self, depth):
        pass


def _classes(attrs) -> set[str]:
    return set((attrs.get("class") or "").split())


class _PropsWalker(_Walker):
    def __init__(self):
        super().__init__()
        self.card_depth: int | None = None
        self.card_seen = False
        self.titles: list[list[str]] = []
        self.cells: list[list] = []
        self.cell_depth: int | None = None

    def on_open(self, tag, attrs, void):
        if void:
            return
        depth = len(self.stack) - 1
        if self.card_depth is None:
            if (not self.card_seen and tag == "div" and attrs.get("aria-labelledby") == CARD_LABEL
                    and CARD_CLASSES <= _classes(attrs)):
                self.card_depth, self.card_seen = depth, True
            return
        classes = _classes(attrs)
        if tag == "a" and TITLE_CLASS in classes:
            self.titles.append(self.capture())
        elif tag == "li" and CELL_CLASSES <= classes:
            self.cells.append([None, None])
            self.cell_depth = depth
        elif tag == "span" and self.cell_depth is not None:
            cell = self.cells[-1]
            if LABEL_CLASS in classes and cell[0] is None:
                cell[0] = self.capture()
            elif ODDS_CLASSES <= classes and cell[1] is None:
                cell[1] = self.capture()

    def on_close(self, depth):
        if self.cell_depth is not None and depth <= self.cell_depth:
            self.cell_depth = None
        if self.card_depth is not None and depth <= self.card_depth:
            self.card_depth = None


def _text(parts) -> str | None:
    return None if parts is None else "".join(parts)


def player_entries(html: str) -> list[tuple]:
    """Entries of the first selected player-stats card, in title order.

    Title ``i`` pairs with cells ``2i`` (over) and ``2i + 1`` (under).  Returns
    ``(pos, player_name, over_label, over_odds, under_label, under_odds)``
    with raw texts; a missing cell or span gives None.
    """
    walker = _PropsWalker()
    walker.feed(html or "")
    walker.close()
    out = []
    for i, title in enumerate(walker.titles):
        over = walker.cells[2 * i] if 2 * i < len(walker.cells) else [None, None]
        under = walker.cells[2 * i + 1] if 2 * i + 1 < len(walker.cells) else [None, None]
        out.append((i, _text(title).strip(), _text(over[0]), _text(over[1]),
                    _text(under[0]), _text(under[1])))
    return out


class _AccordionWalker(_Walker):
    def __init__(self):
        super().__init__()
        self.accordions: list[list[list[str]]] = []
        self.open_accordions: list[tuple[int, int]] = []

    def on_open(self, tag, attrs, void):
        if void:
            return
        depth = len(self.stack) - 1
        if tag == "div" and attrs.get("class") == EXPANDED_ACCORDION:
            self.accordions.append([])
            self.open_accordions.append((depth, len(self.accordions) - 1))
        elif tag == "span" and LABEL_CLASS in _classes(attrs) and self.open_accordions:
            parts = self.capture()
            for _, index in self.open_accordions:
                self.accordions[index].append(parts)

    def on_close(self, depth):
        self.open_accordions = [(d, i) for d, i in self.open_accordions if d < depth]


def outcome_labels(html: str) -> list[str]:
    """Label texts inside each expanded accordion, accordions in document order."""
    walker = _AccordionWalker()
    walker.feed(html or "")
    walker.close()
    return ["".join(parts) for accordion in walker.accordions for parts in accordion]
