"""Preparing web and forum text for language-model training: filters, de-duplication, redaction, packing and sharding."""
