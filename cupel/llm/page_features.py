"""Per-node markup, text and position features for the content extraction model."""

import numpy as np

from cupel.llm.page_trees import CUE_KEYWORDS, ROLE_IDS, Forest
from cupel.llm.tree_model import Trees

# Relative likelihood that each heading role is the article's headline.
_PROMINENCE = {
    ROLE_IDS["title"]: 1,
    ROLE_IDS["heading"]: 0.1,
    ROLE_IDS["subheading"]: 0,
}
_TEXT_BLOCKS = [
    *_PROMINENCE,
    ROLE_IDS["paragraph"],
    ROLE_IDS["item"],
    ROLE_IDS["quote"],
]
_NO_NODE = -1
_CONTAINER_ROLES = ("article", "main", "menu", "header", "footer", "aside", "form")


def describe(forest: Forest) -> Trees:
    """Build a feature vector for each node. Text runs, text blocks and containers get different edge types."""
    stats = _NodeStats(forest)
    noise_masks = [stats.is_aside(), stats.is_masthead(), stats.is_boxed()]
    landmarks = _find_landmarks(
        forest,
        stats.walk,
        stats.plain * ~np.any(noise_masks, axis=0),
        stats.is_text_block,
    )
    metrics = [
        *stats.contents(),
        *(
            relation
            for landmark in landmarks
            for relation in stats.walk.relations(landmark)
        ),
    ]
    # Metrics mean different things for containers and paragraphs, so cross them with node type for separate weights.
    crossed_features = [
        metric * mask
        for mask in (stats.is_container, ~stats.is_container)
        for metric in metrics
    ]
    features = np.array(
        [*stats.markup(), *noise_masks, *crossed_features], np.float32
    ).T
    return Trees(
        forest.parents,
        stats.walk.levels,
        stats.is_text_block + 2 * stats.is_container,
        features,
    )


class _NodeStats:
    """Per-node statistics for a forest, stored as arrays. Text counts cover each node's entire subtree."""

    def __init__(self, forest: Forest):
        self._forest, self.walk = forest, _Walk(forest)
        self._role = {
            name: forest.roles == role_id for name, role_id in ROLE_IDS.items()
        }
        self._cue = {
            name: forest.cues >> bit & 1 == 1 for bit, name in enumerate(CUE_KEYWORDS)
        }
        self._within = {
            name: self.walk.inherited(self._role[name]) for name in _CONTAINER_ROLES
        }
        self.is_text_block = np.isin(forest.roles, _TEXT_BLOCKS)
        self.is_container = ~self.is_text_block & ~self._role["text"]

        self.plain = self.walk.summed(forest.characters - forest.linked_characters)
        self._runs, self._first_run = self.walk.summed(
            self._role["text"]
        ), self.walk.next_marked(self._role["text"])
        self._of_page = _safe_ratio(self.plain, self.plain[self.walk.roots])
        self._direct_share = _safe_ratio(
            self._of_children(self.plain * ~self.is_container), self.plain
        )
        starts_with_subheading = self._role["subheading"][
            forest.parents[self._first_run]
        ]
        self._has_caption = starts_with_subheading & ~self._holds("title", "heading")

    def markup(self) -> list[np.ndarray]:
        """Return features based on each node's role, cues and ancestor roles."""
        role = self._role
        in_article = self._within["article"]
        return [
            *role.values(),
            *self._cue.values(),
            *self._within.values(),
            self._runs == 0,
            role["article"] & in_article[self._forest.parents],
            role["header"] & in_article,
            role["form"] * self._of_page,
        ]

    def contents(self) -> list[np.ndarray]:
        """Return features for each node's text length, link density and contained elements."""
        forest = self._forest
        subtree_sum = self.walk.summed
        is_link_run = forest.linked_characters > 0.8 * forest.characters
        has_article = self._holds("article", "main")
        link_run_counts = subtree_sum(is_link_run)
        return [
            np.log1p(self.plain) / 5,
            np.log1p(_safe_ratio(self.plain, self._runs)) / 5,
            self._of_page,
            _safe_ratio(
                subtree_sum(forest.linked_characters), subtree_sum(forest.characters)
            ),
            _safe_ratio(link_run_counts, self._runs),
            link_run_counts > 0,
            is_link_run[self._first_run],
            self._has_caption,
            subtree_sum(forest.controls) > 0,
            np.log1p(self._of_children(self.is_container)),
            self._direct_share,
            *map(self._holds, ("title", "heading", "subheading")),
            has_article,
            has_article[self.walk.roots]
            & ~has_article
            & ~self._within["article"]
            & ~self._within["main"],
            self._within["article"],
        ]

    def is_aside(self) -> np.ndarray:
        """Flag nodes within an element that has a boilerplate role or cue and contains no title."""
        boilerplate_masks = [self._role[name] for name in ("menu", "footer", "aside")]
        boilerplate_masks += [
            self._cue[name]
            for name in ("comments", "advert", "notice", "links", "margin")
        ]
        return self.walk.inherited(
            np.any(boilerplate_masks, axis=0) & ~self._holds("title")
        )

    def is_masthead(self) -> np.ndarray:
        """Flag nodes within a site header, as opposed to an article header."""
        is_header = self._role["header"] | self._cue["head"] | self._cue["margin"]
        has_content_cue = (
            self._cue["content"] | self._cue["content"][self._forest.parents]
        )
        in_content = self._within["article"] | self._within["main"] | has_content_cue
        return self.walk.inherited(
            is_header & ~in_content & (self._runs < self._runs[self.walk.roots] / 2)
        )

    def is_boxed(self) -> np.ndarray:
        """Flag nodes within a group of containers under a subheading, the typical layout of comments and teasers."""
        caption_is_child = (
            self._forest.depths[self._first_run] == self._forest.depths + 2
        )
        return self.walk.inherited(
            self._has_caption & caption_is_child & (self._direct_share < 0.3)
        )

    def _holds(self, *roles: str) -> np.ndarray:
        return (
            self.walk.summed(np.any([self._role[name] for name in roles], axis=0)) > 0
        )

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._forest.parents, values, len(values))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _find_landmarks(
    forest: Forest, walk: "_Walk", weight: np.ndarray, is_text_block: np.ndarray
) -> list[np.ndarray]:
    """Return each node's page landmarks: the headline, lead text and densest text containers, and the article."""
    is_run = forest.roles == ROLE_IDS["text"]
    nodes = np.arange(len(weight))
    is_heading = np.isin(forest.roles, list(_PROMINENCE))
    containers = np.where(
        is_text_block[forest.parents], forest.parents[forest.parents], forest.parents
    )
    prose_weight = weight * (is_run & ~is_heading[forest.parents])

    # Score headings by the prose after them: a site name is soon followed by links, an article headline by prose.
    breaks = np.append(
        np.flatnonzero(
            (is_run & (weight * 2 <= forest.characters)) | (forest.depths == 0)
        ),
        len(nodes),
    )
    cumulative_prose = np.append(0, np.cumsum(prose_weight))
    following_prose = (
        cumulative_prose[breaks[np.searchsorted(breaks, nodes, "right")]]
        - cumulative_prose[:-1]
    )
    prominence = sum(
        (forest.roles == role_id) * prior for role_id, prior in _PROMINENCE.items()
    )
    headline = walk.best(prominence * weight * np.sqrt(1 + following_prose))

    lead = walk.best(
        np.minimum(prose_weight, 1) * (nodes > headline) * (headline != _NO_NODE)
    )
    # If the page has a headline, down-weight text outside the headline's parent.
    headline_parent = np.where(headline == _NO_NODE, _NO_NODE, forest.parents[headline])
    is_near_headline = walk.inherited(nodes == headline_parent) | (headline == _NO_NODE)
    densest = walk.best(
        np.bincount(
            containers, prose_weight * np.where(is_near_headline, 1, 0.3), len(nodes)
        )
    )
    article = walk.best(np.sign(weight) * (forest.roles == ROLE_IDS["article"]))
    return [
        headline_parent,
        np.where(lead == _NO_NODE, _NO_NODE, containers[lead]),
        densest,
        article,
    ]


class _Walk:
    """Propagates values up and down all trees in a forest, one level at a time."""

    def __init__(self, forest: Forest):
        self._parents = forest.parents
        self._pages = forest.pages
        self.levels = forest.levels()
        self._firsts = np.flatnonzero(forest.depths == 0)
        self.roots = self._firsts[forest.pages]
        self._ends = np.arange(len(self.roots)) + self.summed(np.ones(len(self.roots)))

    def summed(self, values: np.ndarray) -> np.ndarray:
        totals = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(totals, self._parents[level], totals[level])
        return totals

    def inherited(self, mask: np.ndarray) -> np.ndarray:
        mask = mask.copy()
        for level in self.levels:
            mask[level] |= mask[self._parents[level]]
        return mask

    def next_marked(self, mask: np.ndarray) -> np.ndarray:
        """Return the first flagged node in each node's subtree, or the node itself if there is none."""
        nodes = np.arange(len(mask))
        flagged = np.append(np.flatnonzero(mask), len(mask))
        next_flagged = flagged[np.searchsorted(flagged, nodes)]
        return np.where(next_flagged < self._ends, next_flagged, nodes)

    def best(self, scores: np.ndarray) -> np.ndarray:
        """Return the first top-scoring node on each node's page, or ``_NO_NODE`` if no score is positive."""
        top_nodes = np.lexsort((-scores, self._pages))[self._firsts]
        return np.where(scores[top_nodes] > 0, top_nodes, _NO_NODE)[self._pages]

    def relations(self, landmarks: np.ndarray) -> list[np.ndarray]:
        """Return masks for each node's position relative to its landmark, all false if it has none.

        The positions are preceding, ancestor, self, child, deeper descendant and following.
        """
        nodes = np.arange(len(landmarks))
        is_descendant = (nodes > landmarks) & (nodes < self._ends[landmarks])
        is_child = self._parents == landmarks
        relations = [
            self._ends <= landmarks,
            (nodes < landmarks) & (self._ends > landmarks),
            nodes == landmarks,
            is_descendant & is_child,
            is_descendant & ~is_child,
            nodes >= self._ends[landmarks],
        ]
        return [mask & (landmarks != _NO_NODE) for mask in relations]
