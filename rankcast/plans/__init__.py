"""End-to-end batch jobs that read an input folder and write named outputs into another."""
