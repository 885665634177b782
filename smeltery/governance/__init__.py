"""Table governance metadata: tags, lineage and PII propagation."""
