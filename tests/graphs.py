"""A synthetic address-tag graph and its adjacency sets."""

from random import Random

from tests.support import collect_sets_by_key


def generate_clustered_pairs(n_addresses):
    """Generate clusters sharing rare tags, plus common and unique tags, a scanner, duplicates and nulls."""
    rng, pairs = Random(0), []
    for i in range(n_addresses):
        tags = [f"kit{i // 30}-{tag_index}" for tag_index in rng.sample(range(16), 12)]
        tags += ["common", f"own{i}"] if i % 5 == 0 else ["common"]
        pairs += [(f"a{i}", tag) for tag in tags]
    pairs += [("scanner", tag) for _, tag in pairs[::20]]
    pairs += pairs[:50] + [("loner", "unshared"), (None, "common"), ("a0", None)]
    return rng.sample(pairs, len(pairs))


def neighbours(pairs):
    """Return the adjacency sets: tags by address and addresses by tag."""
    return collect_sets_by_key(pairs), collect_sets_by_key(
        (tag, ip) for ip, tag in pairs
    )
