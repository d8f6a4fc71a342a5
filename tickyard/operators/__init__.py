"""DataFrame-to-DataFrame operators; no I/O happens here."""
