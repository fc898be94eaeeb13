"""Row-level operators: keying, snapshot reconstruction and insert-only loads."""
