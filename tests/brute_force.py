"""Naive reference implementations of the crawl rules, using the standard library's HTML parser and URL functions."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

import pyarrow.parquet as pq

from leasemill.presets import RENTAL_SITE


@dataclass(eq=False)
class Element:
    tag: str
    attributes: dict
    content: list = field(default_factory=list)

    def children(self) -> list[Element]:
        return [node for node in self.content if isinstance(node, Element)]

    def with_descendants(self) -> list[Element]:
        return [
            self,
            *(
                element
                for child in self.children()
                for element in child.with_descendants()
            ),
        ]

    def texts_of(self, elements: set[Element]) -> list[str]:
        texts = []
        for node in self.content:
            if isinstance(node, Element):
                texts += node.texts_of(elements)
            elif self in elements:
                texts.append(node)
        return texts


class Tree(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.root = Element("", {})
        self.open = [self.root]
        # Unlike browsers, some parser versions decode '&copy=1' in a link as an HTML entity.
        self.feed(re.sub(r"&(?=\w+=)", "&amp;", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag == "li" or (tag in ("p", "div") and self.open[-1].tag == "p"):
            self.handle_endtag("li" if tag == "li" else "p")
        element = Element(tag, dict(attrs))
        self.open[-1].content.append(element)
        if tag not in ("br", "hr", "img", "link", "meta"):
            self.open.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.open) if element.tag == tag
        ]
        if depths:
            del self.open[depths[-1] :]

    def handle_data(self, data):
        self.open[-1].content.append(data)

    def select(self, xpath: str) -> list[str]:
        steps, _, leaf = xpath.rpartition("/")
        elements = {self.root}
        for axis, tag, position, css_class in re.findall(
            r"(//?)(\w+)(?:\[(\d+)\]|\[@class='(.*?)'\])?", steps
        ):
            parents = (
                {e for ancestor in elements for e in ancestor.with_descendants()}
                if axis == "//"
                else elements
            )
            elements = {
                child
                for parent in parents
                for index, child in enumerate(
                    (c for c in parent.children() if c.tag == tag), 1
                )
                if position in ("", str(index))
                and css_class in ("", child.attributes.get("class"))
            }
        if leaf == "text()":
            return self.root.texts_of(elements)
        ordered_elements = [
            element for element in self.root.with_descendants() if element in elements
        ]
        return [
            element.attributes[leaf[1:]]
            for element in ordered_elements
            if leaf[1:] in element.attributes
        ]

    def record(self, text_selectors: dict, list_selectors: dict) -> dict:
        text_fields = {
            name: next(iter(self.select(xpath)), None)
            for name, xpath in text_selectors.items()
        }
        return text_fields | {
            name: self.select(xpath) for name, xpath in list_selectors.items()
        }


def resolve_url(base: str, href: str) -> str:
    return urljoin(base, href.strip(" \t\n\r\f\v"))


def canonicalize_url(url: str) -> str:
    parts = urlsplit(url)
    user, separator, host = parts.netloc.rpartition("@")
    query = "&".join(sorted(parts.query.split("&")))
    return parts._replace(
        netloc=user + separator + host.lower(), query=query, fragment=""
    ).geturl()


def is_allowed(host: str | None) -> bool:
    return f".{host}".endswith(".rent.example")


@dataclass(frozen=True)
class Link:
    page: dict
    pos: int
    href: str
    target: str

    @property
    def host(self) -> str | None:
        return urlsplit(self.target).hostname

    @property
    def key(self) -> str:
        return canonicalize_url(self.target)


class StoredSite:
    """A table of fetches, in ``page_id`` order, with the links and records extracted from it."""

    def __init__(self, folder: str):
        self.folder = folder
        self.fetches = (
            pq.read_table(f"{folder}/site_pages.parquet").sort_by("page_id").to_pylist()
        )
        self.pages = [page for page in self.fetches if page["http_status"] == 200]
        for page in self.pages:
            page["tree"] = Tree(page["html"])
            page["record"] = page["tree"].record(
                RENTAL_SITE.text_selectors, RENTAL_SITE.list_selectors
            )
        self.details = [page for page in self.pages if "/p/" in page["url"]]
        self.indexes = [
            page
            for page in self.pages
            if re.fullmatch(r"https://rent\.example/list/\?page=[1-9]\d*", page["url"])
        ]
        self.links = [
            Link(page, pos, href, resolve_url(page["url"], href))
            for page in self.indexes
            for pos, href in enumerate(page["tree"].select(RENTAL_SITE.link_selector))
        ]
        self.allowed = [link for link in self.links if is_allowed(link.host)]

    def linked_pages(self) -> list[dict]:
        url_keys = {link.key for link in self.allowed}
        return [
            page for page in self.pages if canonicalize_url(page["url"]) in url_keys
        ]

    def graph(self) -> dict[str, set[str]]:
        adjacency = {canonicalize_url(page["url"]): set() for page in self.pages}
        for page in self.pages:
            outlinks = {
                canonicalize_url(resolve_url(page["url"], href))
                for href in page["tree"].select("//a/@href")
            }
            adjacency[canonicalize_url(page["url"])] |= (
                outlinks & adjacency.keys()
            ) - {canonicalize_url(page["url"])}
        return adjacency


def expected_store_rows(pages: list[dict]) -> list[tuple]:
    """Return the expected listing store rows after upserting each page's record in order."""
    first_seq, rows = {}, {}
    for page in pages:
        posting_id = page["record"]["posting_id"]
        first_seq.setdefault(posting_id, page["page_id"])
        rows[posting_id] = (
            *page["record"].values(),
            first_seq[posting_id],
            page["page_id"],
        )
    return list(rows.values())
