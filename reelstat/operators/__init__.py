"""DataFrame operators that keep skewed keys and global ranks distributed."""
