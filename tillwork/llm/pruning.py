"""Select the main content nodes of a page layout using site-level importance scores."""

from collections import defaultdict
from dataclasses import dataclass, field

from tillwork.llm.page_outline import (
    ARTICLE,
    CELLS,
    FURNITURE,
    PROSE,
    SECTION,
    STYLED_PROSE,
    TITLE,
)

# Fraction of its parent's weight a child needs to be selected as the article. The lower threshold
# applies if it is the only child with both a title and paragraphs.
MAIN_SHARE = 0.5
HEADED_SHARE = 0.3

# Minimum number and fraction of pages for repeated content inside the article to count as template
# text. Below that, the repetition may come from duplicates of a single article.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 0.3

_TEXT_ROLES = {PROSE, STYLED_PROSE}


@dataclass(eq=False)
class Branch:
    """A site tree node with its per-page statistics and subtree aggregates."""

    index: int
    parent: int
    look: int
    role: int
    pages: int
    elements: float
    chars: float
    unlinked: float
    importance: float
    is_fixed: bool
    children: list["Branch"] = field(default_factory=list)
    weight: float = 0.0
    text_nodes: int = 0
    roles: set[int] = field(default_factory=set)

    def weigh(self, min_importance: float) -> None:
        """Sum the subtree's importance-weighted characters and collect important branches' roles.

        Children that share a signature and each have several text nodes, such as comments or
        teasers, are weighted as a single child.
        """
        children_by_signature = defaultdict(list)
        for child in self.children:
            children_by_signature[child.look].append(child)
            self.text_nodes += child.text_nodes
            self.roles |= child.roles
        self.text_nodes += self.chars > 0
        self.weight = self.importance * self.chars
        for group in children_by_signature.values():
            if all(child.text_nodes > 1 and child.role != SECTION for child in group):
                self.weight += max(child.weight / child.elements for child in group)
            else:
                self.weight += sum(child.weight for child in group)
        if self.roles or self.importance > min_importance:
            self.roles.add(self.role)

    def main_child(self) -> "Branch | None":
        """Return the child that contains the whole article, or None if there is no such child."""
        if self.role == ARTICLE or not self.children:
            return None
        article_children = [
            child for child in self.children if {ARTICLE, TITLE} <= child.roles
        ]
        if len(article_children) == 1:
            return article_children[0]
        total_weight = self.importance * self.chars + sum(
            child.weight for child in self.children
        )
        titled_children = [
            child
            for child in self.children
            if TITLE in child.roles and child.roles & _TEXT_ROLES
        ]
        if (
            len(titled_children) == 1
            and titled_children[0].weight >= HEADED_SHARE * total_weight
        ):
            candidate = titled_children[0]
        else:
            candidate = max(self.children, key=lambda child: child.weight)
            matching_children = [
                child for child in self.children if child.look == candidate.look
            ]
            # Containers with the same signature form one text, unless one is clearly boilerplate.
            is_fragment = len(matching_children) > 1 and all(
                child.roles for child in matching_children
            )
            if is_fragment or candidate.weight <= MAIN_SHARE * total_weight:
                return None
        return (
            None
            if candidate.role in (*_TEXT_ROLES, TITLE)
            or self._goes_on_beside(candidate)
            else candidate
        )

    def _goes_on_beside(self, candidate: "Branch") -> bool:
        """Check ``candidate``'s siblings for paragraphs, a title with a lead, or more sections."""
        siblings = [
            child for child in self.children if child.roles and child is not candidate
        ]
        roles = {child.role for child in siblings}
        has_sections = any(
            (child.role, child.look) == (SECTION, candidate.look) for child in siblings
        )
        return PROSE in roles or {TITLE, STYLED_PROSE} <= roles or has_sections

    def is_whole_article(self) -> bool:
        """Return whether this is an article with its own title and text.

        If so, nested articles are treated as comments.
        """
        own_roles = set().union(
            *(child.roles for child in self.children if ARTICLE not in child.roles)
        )
        return (
            self.role == ARTICLE
            and TITLE in own_roles
            and bool(own_roles & _TEXT_ROLES)
        )


def _is_boilerplate_only(branches: list[Branch], threshold: float) -> bool:
    """Return whether a page has no article element and contains only links and static site text."""
    text_branches = [
        branch for branch in branches if branch.chars and branch.unlinked > threshold
    ]
    has_article = any(
        branch.role == ARTICLE and branch.text_nodes for branch in branches
    )
    return (
        bool(text_branches)
        and all(branch.is_fixed for branch in text_branches)
        and not has_article
    )


def compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return a flag per node indicating whether to keep its direct text.

    Each item of ``nodes`` holds the required fields of ``Branch``. Outside the main branch, only
    the closest preceding title is kept. Inside it, comments and low-importance nodes are dropped,
    except for the article's own unstyled paragraphs, lists and tables.
    """
    branches = [Branch(**node) for node in nodes]
    content_branches = [branch for branch in branches if branch.role != FURNITURE]
    min_importance = (
        threshold
        * max(content_branches, key=lambda b: b.importance * b.chars).importance
    )
    for branch in reversed(content_branches):
        branch.weigh(min_importance)
        if branch.index and branch.text_nodes:
            branches[branch.parent].children.append(branch)
    keep_mask = [False] * len(branches)
    if _is_boilerplate_only(content_branches, threshold):
        return keep_mask
    main = branches[0]
    while child := main.main_child():
        main = child

    is_whole_article = main.is_whole_article()
    is_prose = main.role == ARTICLE or any(
        c.role == PROSE and c.roles for c in main.children
    )
    stack = [(main, False)]
    while stack:
        branch, is_body_text = stack.pop()
        is_rare = branch.pages < min(
            max(TEMPLATE_PAGES, TEMPLATE_SHARE * main.pages), main.pages
        )
        is_exempt = (is_body_text or is_rare) and (
            branch.unlinked > threshold or branch.role == TITLE
        )
        keep_mask[branch.index] = branch.importance > min_importance or is_exempt
        children_in_body = is_prose if branch is main else is_body_text
        stack += [
            (child, children_in_body and child.role in (PROSE, TITLE, SECTION, CELLS))
            for child in branch.children
            if not (
                is_whole_article and child.role == ARTICLE and TITLE not in child.roles
            )
        ]
    preceding_titles = [
        b
        for b in content_branches
        if b.role == TITLE and b.roles and b.index < main.index
    ]
    if preceding_titles and TITLE not in main.roles:
        keep_mask[preceding_titles[-1].index] = True
    return keep_mask
