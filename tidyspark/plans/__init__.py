"""End-to-end jobs and the analyses built on their outputs."""
