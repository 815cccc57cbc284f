"""DataFrame operators over long-form cell dumps."""
