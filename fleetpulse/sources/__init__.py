"""Readers for the exported workbook tables and the stored fact tables."""
