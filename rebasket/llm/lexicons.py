"""Hand-written labelling rules for the toxicity model. Noise is expected, as the label model weights each rule."""

# Words that are abusive or common in abusive text, by category.
LEXICONS = {
    "insults": "ass asshole bastard buffoon clown creep cretin dimwit dumbass dunce fool freak halfwit idiot idiots "
    "imbecile jackass jerk loser losers lowlife moron morons nitwit prick scum scumbag trash twit vermin",
    "contempt": "brainless contemptible despicable disgusting dumb filthy hideous idiotic ignorant incompetent "
    "moronic pathetic repulsive revolting stupid ugly useless vile worthless",
    "profanity": "bitch bullshit crap damn dick fuck fucked fucker fucking goddamn motherfucker piss shit shitty",
    "violence": "behead choke exterminate hang kill lynch murder punch shoot slaughter stab strangle torture",
    "foreign_insults": "abruti abschaum arschloch basura cabrón connard crétin depp dummkopf estúpido gilipollas "
    "idiota imbécil imbécile merde mierda ordure pendejo salaud scheiße trottel vollidiot",
}

# RE2 patterns for phrases and formatting associated with abusive text.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such |so |just |nothing but )an? ",
    "threat": r"(?i)\bi(?:'ll| will| am going to) (?:kill|hurt|find|destroy|beat) you",
    "dismissal": r"(?i)\b(?:shut up|go to hell|get lost|drop dead|kill yourself|nobody (?:likes|wants) you)\b",
    "masked_word": r"[A-Za-z][*#$%]{2,}[A-Za-z]",
    "shouting": r"(?:[A-Z]{3,}[ ,!]+){3}[A-Z]{2,}!",
}
