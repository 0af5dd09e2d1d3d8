"""Reading cards, fields, links and pager labels from page markup."""

import itertools

from flatscope.functions import html as h

OLX = h.CardReader("div.css-1apmciz", "h4", "p.css-uj7mm0", "p.css-vbz67q", None, "span.css-6as4g5",
                   "a.css-1tqlkj0", "a.css-b6tdh7")
OT = h.CardReader("div.list__item__wrap__content", "h2", "div.list__item__price", "p.list__item__content__subtitle",
                  "div.listItemFooter__date span", "p.list__item__details__icons__element__desc",
                  'a[class="list__item__content__title__name link"]', "a.pages__item__link")

# Page markup made up for the test.
OLX_PAGE = """<html><head><script>var t = "<div class=\\"css-1apmciz\\"><h4>fake</h4></div>";</script>
<style>.css-1apmciz{}</style></head><body><ul><li>one<li>two</ul>
<div class="css-1apmciz extra" data-cy="l-card"><div>
 <a class="css-1tqlkj0" href="/d/oferta/a.html?x=1&amp;y=2"><h4>  Flat &amp; garden\n</h4></a>
 <p class="css-uj7mm0">599 000 zł<span>do negocjacji</span></p></div>
 <p class="css-vbz67q">Wyrwin, Oak - 12 maja 2026</p>
 <span class="css-6as4g5">48 m<sup>2</sup></span><span class="css-6as4g5">99 m²</span><br>
</div>
<div class="css-1apmciz"><a class="css-1tqlkj0" href=""><h4></h4></a>
 <p class="css-uj7mm0">1 zł</p><p class="css-vbz67q">X</p></div>
<p>unclosed paragraph
<nav><a class="css-b6tdh7">1</a><a class="css-b6tdh7"> 2 </a><a class="css-b6tdh7">4</a></nav></body></html>"""

OT_PAGE = """<div class="list__item__wrap__content">
<a class="link list__item__content__title__name" href="https://b.example/1"><h2>Swapped link</h2></a>
<p class="list__item__content__subtitle">Wyrwin, Ash</p><p class="list__item__details__icons__element__desc">48 m2</p>
<div class="list__item__price">Nowa cena<br>650 000 zł<br>599 000 zł</div>
<div class="listItemFooter__date"><i>x</i><span>dziś</span></div></div>
<div class="list__item__wrap__content"><a class="list__item__content__title__name link" href="https://b.example/2">
<h2>Right</h2></a><div class="listItemFooter__date"></div></div>
<a class="pages__item__link">1</a><a class="pages__item__link">3</a>"""


def test_olx_cards_fields_and_links():
    root = h.parse(OLX_PAGE)
    found = OLX.cards(root)
    assert len(found) == 2
    assert OLX.fields_of(found[0]) == ["Flat & garden", "599 000 złdo negocjacji", "Wyrwin, Oak - 12 maja 2026",
                                       None, "48 m2"]
    assert OLX.href_of(found[0]) == "/d/oferta/a.html?x=1&amp;y=2"
    assert OLX.fields_of(found[1]) == ["", "1 zł", "X", None, None]
    assert OLX.href_of(found[1]) is None
    assert OLX.pager_labels(root) == ["1", "2", "4"]


def test_ot_exact_link_class_and_nested_date():
    root = h.parse(OT_PAGE)
    found = OT.cards(root)
    assert len(found) == 2
    assert OT.href_of(found[0]) is None
    assert OT.fields_of(found[0]) == ["Swapped link", "Nowa cena650 000 zł599 000 zł", "Wyrwin, Ash", "dziś", "48 m2"]
    assert OT.href_of(found[1]) == "https://b.example/2"
    assert OT.fields_of(found[1])[3] is None
    assert OT.pager_labels(root) == ["1", "3"]


def test_serialised_card_reads_the_same():
    for reader, page in ((OLX, OLX_PAGE), (OT, OT_PAGE)):
        for card in reader.cards(h.parse(page)):
            again = reader.cards(h.parse(h.serialize(card)))[0]
            assert reader.fields_of(again) == reader.fields_of(card)
            assert reader.href_of(again) == reader.href_of(card)


def test_pages_without_cards_do_not_fail():
    for page in ["", "<html><body><p>503 Service Unavailable</body></html>", "<div class='css-1apmciz'",
                 "</div></div><li><li>"]:
        assert OLX.cards(h.parse(page)) == [] or isinstance(OLX.cards(h.parse(page)), list)


def test_deeply_nested_card_and_unknown_sections():
    from flatscope.functions import html

    deep = "<b>" * 3000 + "x" + "</b>" * 3000
    assert html.serialize(html.parse(f"<p>{deep}</p>").children[0]) == f"<p>{deep}</p>"
    assert [n.tag for n in html.parse("<i></i><![x[y]]><u></u>").children if not isinstance(n, str)] == ["i", "u"]


def _outline(node):
    """The element with its attributes and content, neighbouring texts joined."""
    inner = []
    for child in node.children:
        if isinstance(child, h.Node):
            inner.append(_outline(child))
        elif inner and isinstance(inner[-1], str):
            inner[-1] += child
        else:
            inner.append(child)
    return [node.tag, node.attrs, inner]


def test_plain_markup_is_read_without_the_full_parser():
    # Page markup made up for the test.
    page = ('<!DOCTYPE html><html><script>if (a < b) {"&amp;"}</script><!-- x --><P Class="a &amp; b"\n hidden a="1" a="2">'
            '1 &lt; 2<br/><img src="u?a&amp;b">\n<li>x<li>y</P></i>z</html> &copy')
    assert h._parse_plain(page) is not None
    assert _outline(h.parse(page)) == _outline(h._parse_any(page))


def test_any_markup_gives_the_tree_of_the_full_parser():
    # Pieces of markup made up for the test, many of them broken on purpose.
    pieces = ['<p class="a b">', "</p>", "<br />", "<img src='x'>", "<script>", "</script>", "<style/>", "a < b", "&amp;", "&lt",
              "&#12", "<!---->", "<!-->", "<!DOCTYPE x>", '<a HREF="?a&amp;b=1&copy=2" x>', "</A >", "</", "<", ">", '"', "<![x]>", "<b c=\"d"]
    for page in ("".join(three) for three in itertools.product(pieces, repeat=3)):
        assert _outline(h.parse(page)) == _outline(h._parse_any(page)), page
