SELECT payload AS id, dic_name FROM code_feed JOIN base_dic ON dic_code = payload
