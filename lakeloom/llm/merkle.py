"""Document fingerprints as Merkle trees over sections and paragraphs.

A text is cut into sections at blank lines, sections into paragraphs at line
breaks, and paragraphs into stretches of 64 characters (8 in paragraphs of fewer
than 128), whose hashes are the leaves.  Each inner node hashes its children's hashes, so equal roots mean
equal texts, and following the branches that differ leads to the edits.  The
fingerprint is the tree as text: ``root:leaves``, with ``/`` between sections,
``;`` between paragraphs and ``,`` between leaves.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = r"\n([ \t\r]*)\n"
STRETCH, SHORT_STRETCH, SHORT = r"(?s).{1,64}", r"(?s).{1,8}", 128


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text column; NULL counts as an empty text."""

    def paragraph(words: Column) -> Column:
        size = F.when(F.length(words) < SHORT, SHORT_STRETCH).otherwise(STRETCH)
        stretches = F.regexp_extract_all(words, size, F.lit(0))
        return F.array_join(F.transform(stretches, lambda x: F.lower(F.hex(F.xxhash64(x)))), ",")

    def section(part: Column) -> Column:
        return F.array_join(F.transform(F.split(part, "\n", -1), paragraph), ";")

    text = F.coalesce(text, F.lit(""))
    parts = F.arrays_zip(F.split(text, SECTION, -1).alias("own"), F.regexp_extract_all(text, F.lit(SECTION), F.lit(1)).alias("blank"))
    # White space on the blank line after a section counts as the section's last paragraph.
    sections = F.transform(parts, lambda x: section(F.concat(x["own"], F.when(x["blank"] != "", F.concat(F.lit("\n"), x["blank"])).otherwise(""))))
    return F.transform(F.array(sections), lambda own: F.concat(root(own), F.lit(":"), F.array_join(own, "/")))[0]


def root(sections: Column) -> Column:
    """Root hash over the hashes of sections, which hash those of their paragraphs."""

    def node(section: Column) -> Column:
        return F.md5(F.array_join(F.transform(F.split(section, ";", -1), F.md5), ";"))

    return F.md5(F.array_join(F.transform(sections, node), "/"))


def leaves(print_: Column) -> Column:
    """Distinct leaf hashes of a fingerprint."""
    return F.array_remove(F.array_distinct(F.split(F.substring_index(print_, ":", -1), "[/;,]", -1)), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of leaves that two fingerprints have in common, from 0 to 1; 1 if their roots are equal."""
    a, b = leaves(left), leaves(right)
    common = 2.0 * F.size(F.array_intersect(a, b)) / F.greatest(F.size(a) + F.size(b), F.lit(1))
    return F.when(F.substring_index(left, ":", 1) == F.substring_index(right, ":", 1), 1.0).otherwise(common)


def edited_paragraphs(left: Column, right: Column) -> Column:
    """Where two fingerprints differ: (section, paragraph) places, from 0, of the left text's changed or removed paragraphs.

    Branches are compared place by place; empty for equal roots.
    """
    ours = F.split(F.substring_index(left, ":", -1), "/", -1)
    theirs = F.split(F.substring_index(right, ":", -1), "/", -1)

    def in_section(section: Column, i: Column) -> Column:
        other = F.split(F.coalesce(F.get(theirs, i), F.lit("")), ";", -1)
        place = F.transform(
            F.split(section, ";", -1),
            lambda x, j: F.struct(i.alias("section"), j.alias("paragraph"), (~x.eqNullSafe(F.get(other, j))).alias("differs")),
        )
        same = section.eqNullSafe(F.get(theirs, i))
        return F.when(same, F.slice(place, 1, 0)).otherwise(F.filter(place, lambda x: x["differs"]))

    places = F.flatten(F.transform(ours, in_section))
    return F.transform(places, lambda x: F.struct(x["section"].alias("section"), x["paragraph"].alias("paragraph")))
