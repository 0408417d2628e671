SELECT string_split('và của là có trong với cho các về tại những một cái đã đến đi', ' ') AS stop_words
