"""Models trained on the loan book: probability of default, pricing, applicant segmentation and expected loss."""
