"""Bronze-layer jobs for raw incoming data: batches, clinic files, payloads, samples and test feeds."""
