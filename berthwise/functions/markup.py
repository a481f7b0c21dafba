"""An HTML parser that reads broken declarations as browsers do."""

from __future__ import annotations

from html.parser import HTMLParser


class TolerantParser(HTMLParser):
    """The standard parser, but ``<![anything]>`` is a comment up to the next ``>`` instead of an error."""

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i, report)
