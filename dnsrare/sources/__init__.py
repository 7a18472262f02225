"""Readers for DNS records, capture exports, feedback files and result files."""
