"""Report on a corpus: its duplicates, secrets, personal data, toxicity, mix and packing."""

from callyield.llm.command_line import REPORTS, run_from_command_line

if __name__ == "__main__":
    run_from_command_line(REPORTS, __doc__)
