SELECT * FROM draft_review
