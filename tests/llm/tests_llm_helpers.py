"""Plain answers that tests compare distributed results with."""


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    """The smallest node that each of ``n`` nodes reaches."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            if label[a] != least or label[b] != least:
                label[a] = label[b] = least
                changed = True
    return label
