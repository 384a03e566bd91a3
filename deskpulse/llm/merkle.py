"""Fingerprint documents as Merkle trees of sections and paragraphs, using only built-in Spark functions.

Each line is a paragraph. Sections use content-defined chunking: a section ends at an empty line or at a paragraph whose
digest starts with 0 or 1. Text without empty lines is therefore still split, into sections of eight paragraphs on
average, and an insertion does not shift later boundaries. Each paragraph's children are its sentences, split on full
stops, so the unchanged parts of a long paragraph still match after an edit.

A tree is a struct of ``root``, ``sections`` (``digest``, ``first`` paragraph, ``size``) and ``paragraphs`` (``digest``,
``chars``, and ``sentences`` with the same two fields). Digests are hex-encoded SHA-256, with a domain separation prefix
per level so that text cannot be mistaken for an internal node. Comparing trees does not require the original text.
See Merkle, "A Digital Signature Based on a Conventional Encryption Function" (1987).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.logic import let
from deskpulse.llm.corpus import null_to_empty


def merkle_tree(text: Column) -> Column:
    """Build the Merkle tree of a text.

    Roots are equal if and only if the texts are. Null is treated as empty text, which has one paragraph.
    """
    paragraphs = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), _build_paragraph_node
    )

    def build_tree(leaves: Column, sections: Column) -> Column:
        root = _digest("D", F.array_join(sections.digest, ""))
        return F.struct(
            root.alias("root"), sections.alias("sections"), leaves.alias("paragraphs")
        )

    return let(
        paragraphs,
        lambda leaves: let(
            _build_section_nodes(leaves), lambda sections: build_tree(leaves, sections)
        ),
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the Merkle ``tree`` of its ``text``, keeping null and duplicate IDs."""
    return docs.select("doc_id", merkle_tree(null_to_empty("text")).alias("tree"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Compute the length-weighted Dice coefficient (0 to 1) of two trees' distinct sentences.

    Equal roots score 1. Empty sentences are ignored, so different texts with only empty sentences score 0.
    """

    def get_sentence_keys(doc_tree: Column) -> Column:
        sentences = F.filter(
            F.flatten(doc_tree.paragraphs.sentences), lambda node: node.chars > 0
        )
        return F.array_distinct(
            F.transform(
                sentences, lambda node: F.concat_ws(":", node.chars, node.digest)
            )
        )

    def sum_weights(keys: Column) -> Column:
        return _array_sum(
            F.transform(
                keys, lambda key: F.substring_index(key, ":", 1).cast("bigint") + 1
            )
        )

    def compute_dice(left: Column, right: Column) -> Column:
        return (
            2
            * sum_weights(F.array_intersect(left, right))
            / F.greatest(sum_weights(left) + sum_weights(right), F.lit(1))
        )

    similarity = let(
        get_sentence_keys(tree),
        lambda left: let(
            get_sentence_keys(other), lambda right: compute_dice(left, right)
        ),
    )
    return F.when(tree.root == other.root, 1.0).otherwise(similarity)


def first_changed_paragraph(tree: Column, other: Column) -> Column:
    """Return the zero-based index of the first paragraph that differs between two trees, or null if they are equal.

    Only the paragraphs of the first differing section are compared.
    """

    def find_first_mismatch(left: Column, right: Column) -> Column:
        return (
            F.array_position(
                F.zip_with(left.digest, right.digest, F.equal_null), False
            ).cast("int")
            - 1
        )

    def search_section(section_index: Column) -> Column:
        left = F.get(tree.sections, section_index)
        right = F.get(other.sections, section_index)
        paragraph_index = left.first + find_first_mismatch(
            _section_leaves(tree, left), _section_leaves(other, right)
        )
        return F.coalesce(paragraph_index, left.first, right.first)

    return F.when(
        tree.root != other.root,
        let(find_first_mismatch(tree.sections, other.sections), search_section),
    )


def diff_paragraphs(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of `fingerprint_documents`, traversing only the roots and sections that differ.

    Returns ``doc_id``, ``change`` (``removed`` from the old version or ``added`` in the new one), and the ``paragraph``
    index and ``chars`` in that version. Paragraphs that only moved are omitted. A document missing from one side is
    listed in full. Rows with a null ``doc_id`` cannot be matched and are dropped; duplicate rows count once.
    """
    versions = old.withColumn("change", F.lit("removed")).unionByName(
        new.withColumn("change", F.lit("added"))
    )
    roots = versions.filter(F.isnotnull("doc_id")).select(
        "doc_id", "change", F.col("tree.root").alias("digest"), "tree"
    )
    trees = _find_unmatched_nodes(
        roots.dropDuplicates(["doc_id", "change", "digest"]), "digest"
    )
    tree = F.col("tree")
    subtrees = F.transform(
        tree.sections,
        lambda section: section.withField("leaves", _section_leaves(tree, section)),
    )
    sections = _find_unmatched_nodes(
        trees.select("doc_id", "change", F.inline(subtrees)), "first"
    )
    leaves = sections.select(
        "doc_id", "change", "first", F.posexplode("leaves").alias("offset", "leaf")
    )
    paragraphs = leaves.select(
        "doc_id",
        "change",
        (F.col("first") + F.col("offset")).alias("paragraph"),
        "leaf.*",
    )
    return _find_unmatched_nodes(paragraphs.drop("sentences"), "paragraph").drop(
        "digest"
    )


def _find_unmatched_nodes(nodes: DataFrame, order_col: str) -> DataFrame:
    """Pair the n-th occurrence of a digest in one version with the n-th in the other; return the unmatched nodes."""
    digest_window = Window.partitionBy("doc_id", "digest")
    is_added = F.col("change") == "added"
    n_added = F.count_if(is_added).over(digest_window)
    n_removed = F.count_if(~is_added).over(digest_window)
    row_number = F.row_number().over(digest_window.orderBy("change", order_col))
    is_unmatched = F.when(is_added, row_number > n_removed).otherwise(
        row_number - n_added > n_added
    )
    return nodes.withColumn("is_left", is_unmatched).filter("is_left").drop("is_left")


def _build_paragraph_node(line: Column) -> Column:
    def build_sentence(text: Column) -> Column:
        return F.struct(_digest("T", text), F.length(text).alias("chars"))

    def build_paragraph(sentences: Column) -> Column:
        digest = _digest("P", F.array_join(sentences.digest, ""))
        return F.struct(
            digest, F.length(line).alias("chars"), sentences.alias("sentences")
        )

    # Split on a single literal character to avoid a regex, which Spark would compile for every line.
    delimited = F.replace(line, F.lit("。"), F.lit("。."))
    return let(F.transform(F.split(delimited, r"\."), build_sentence), build_paragraph)


def _build_section_nodes(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        return F.when(
            (leaf.chars == 0) | (leaf.digest < "2") | (index + 1 == F.size(leaves)),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        digest = _digest(
            "S", F.array_join(F.slice(leaves, start + 1, end - start).digest, "")
        )
        return F.struct(digest, start.alias("first"), (end - start).alias("size"))

    def split_into_sections(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda end, index: build_section(
                F.nvl(F.get(ends, index - 1), F.lit(0)), end
            ),
        )

    return let(
        F.array_compact(F.transform(leaves, get_section_end)), split_into_sections
    )


def _section_leaves(tree: Column, section: Column) -> Column:
    return F.slice(tree.paragraphs, section.first + 1, section.size)


def _digest(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256).alias("digest")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
