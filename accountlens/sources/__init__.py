"""File discovery and I/O for exports, delivered files, published results and stored tables."""
