"""Price drops of links, with state for ``applyInPandasWithState``.

A call from Spark costs some milliseconds, so links are called for in groups:
once per group and micro-batch, with the group's rows of that batch and the
saved state of all its links. Times come in and go out as
epoch microseconds, so ordering never depends on the session time zone.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

DROP_OUTPUT = ("card_id bigint, source string, url string, alert_us bigint, old_price double, "
               "new_price double, version bigint")
DROP_STATE = "links string"
LINK_GROUPS = 1024


class SavedLink:
    """One link's part of its group's state: (sightings, version), or None for a new link."""

    def __init__(self, saved):
        self.get = saved

    @property
    def exists(self) -> bool:
        return self.get is not None

    def update(self, value) -> None:
        self.get = value


def price_drops_of_group(key, batches, state):
    """``price_drops_of_link`` for each link that the batch has cards of."""
    links = json.loads(state.get[0]) if state.exists else {}
    arrived = defaultdict(lambda: {"scraped_us": [], "card_id": [], "price": []})
    for pdf in batches:
        for source, url, *card in zip(*(pdf[c] for c in ("source", "url", "scraped_us", "card_id", "price"))):
            for values, value in zip(arrived[source, url].values(), card):
                values.append(value)
    changed = []
    for link, cards in arrived.items():
        name = json.dumps(link)
        saved = SavedLink(links.get(name))
        changed += price_drops_of_link(link, [cards], saved)
        links[name] = saved.get
    state.update((json.dumps(links),))
    if changed:
        yield pd.concat(changed, ignore_index=True)


def price_drops_of_link(key, batches, state):
    """Merge the batch's sightings of a link into its saved ones and emit what they change.

    Sightings are ordered by (scraped_at, card_id) whatever their arrival; a
    card seen again (same card_id) counts once. A new sighting can only change
    its own alert and that of the sighting after it, so only these are
    emitted. A late card can take back an alert: that is a row without an
    old_price. Of a card's rows the one with the highest version counts.
    """
    saved = [tuple(s) for s in json.loads(state.get[0])] if state.exists else []
    version = (state.get[1] + 1) if state.exists else 1
    known = {card for _, card, _ in saved}
    new = {}
    for pdf in batches:
        for at, card, price in zip(pdf["scraped_us"], pdf["card_id"], pdf["price"]):
            if int(card) not in known:
                new[int(card)] = (int(at), int(card), float(price))
    if not new:
        return
    ordered = sorted([*saved, *new.values()])
    state.update((json.dumps(ordered), version))
    alerts = []
    for (_, card_before, price_before), (at, card, price) in zip(ordered, ordered[1:]):
        dropped = price < price_before
        if (card in new and dropped) or (card not in new and card_before in new):
            alerts.append((card, at, price_before if dropped else None, price))
    if alerts:
        yield pd.DataFrame({
            "card_id": [a[0] for a in alerts], "source": key[0], "url": key[1], "alert_us": [a[1] for a in alerts],
            "old_price": pd.array([a[2] for a in alerts], dtype="Float64"), "new_price": [a[3] for a in alerts],
            "version": version})
